import pandas as pd
from tablewright.plans.games.model import stopping_round


def test_boosting_stops_at_the_first_round_without_patience_left():
    assert stopping_round([5, 4, 4, 4, 1], 2) == (2, True)
    assert stopping_round([5, 4, 3, 3], 2) == (3, False)
