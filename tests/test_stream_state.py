"""What streams keep of each listing."""

from __future__ import annotations

import json

import pandas as pd

from hearthlake.streaming import listings


class _State:
    """Stands in for the state of one bucket."""

    def __init__(self, value: str):
        self.exists, self.get = True, (value,)

    def update(self, value: tuple) -> None:
        self.get = value


def test_a_batch_parses_only_the_listings_it_names():
    # Made-up state: the value of listing b is no JSON, so that reading it would fail.
    state = _State('"b"\tunread\n"a"\t[[["100", "For Sale"]], {}]')
    batch = pd.DataFrame({
        listings.KEY: ["a"], "version": ['["200", "For Sale"]'], "place": ["[]"], "rank": ['["t1"]'], "postcode": ["P1"],
    })
    changes = pd.concat(listings._mart_changes((0,), iter([batch]), state))
    assert sorted(changes.itertuples(index=False, name=None), key=str) == [("P1", 300, 2, 2), (None, -100, -1, -1)]
    held = dict(line.split("\t") for line in state.get[0].split("\n"))
    assert held['"b"'] == "unread" and len(json.loads(held['"a"'])[0]) == 2
