"""Reports without reference SQL, checked against plain pandas over collected rows."""

from __future__ import annotations

import pandas as pd
import pytest

from creasekit.operators import batting, bowling, models
from creasekit.operators.compare import compare_players, stacked_careers
from creasekit.plans import jobs
from creasekit.sources.tables import tables_from_folder


@pytest.fixture(scope="module")
def balls(spark, sf001):
    d = tables_from_folder(spark, sf001).deliveries
    return d, d.select("match_id", "batsman", "batsman_runs").toPandas()


def _two_batters(pdf):
    return list(pdf.groupby("batsman").batsman_runs.sum().sort_values(ascending=False).index[:2])


def test_head_to_head_brute_force_and_swap(balls):
    d, pdf = balls
    a, b = _two_batters(pdf)
    per = pdf[pdf.batsman.isin([a, b])].groupby(["match_id", "batsman"]).batsman_runs.sum().unstack()
    both = per.dropna()
    got = batting.player_head_to_head(d, a, b).collect()
    if both.empty:
        assert got == []
        return
    row = got[0]
    assert row["matches"] == len(both)
    assert row["player_a_better"] == int((both[a] > both[b]).sum())
    assert row["player_b_better"] == int((both[a] < both[b]).sum())
    assert row["ties"] == int((both[a] == both[b]).sum())
    swapped = batting.player_head_to_head(d, b, a).collect()[0]
    assert (swapped["player_a_better"], swapped["player_b_better"]) == (row["player_b_better"], row["player_a_better"])
    assert batting.player_head_to_head(d, a, "Nobody At All").collect() == []


def test_win_factors_rank_and_effect(spark, sf001):
    fitted = jobs._win_model(spark, sf001)
    got = models.win_factors(fitted).toPandas()
    coefs = dict(zip(models.WIN_FEATURES, map(float, fitted.model.coefficients)))
    expected = sorted(coefs, key=lambda f: (-abs(coefs[f]), f))
    assert list(got.sort_values("rank").feature) == expected
    for r in got.itertuples():
        assert r.coefficient == pytest.approx(coefs[r.feature])
        assert r.effect == ("Helps" if r.coefficient >= 0 else "Hurts")
    assert len(models.win_factors(fitted, top=3).collect()) == 3


def test_venue_labels(spark, sf001):
    preds = jobs._score_model(spark, sf001).predictions
    got = models.predictions_by_venue(preds, top=3).toPandas()
    p = preds.toPandas()
    counts = p.groupby("venue").size().reset_index(name="n").sort_values(["n", "venue"], ascending=[False, True])
    top = set(counts.venue[:3])
    merged = got.merge(p[["match_id", "inning", "batting_team", "venue"]], on=["match_id", "inning", "batting_team"])
    assert len(merged) == len(p)
    assert all((r.venue_label == r.venue) if r.venue in top else (r.venue_label == "Other") for r in merged.itertuples())


def test_compare_players_lines_up_both_summaries(balls):
    d, pdf = balls
    players = _two_batters(pdf)
    side = compare_players(d, players).toPandas().set_index("player")
    bat = batting.batting_summary(d).toPandas().set_index("batsman").loc[players]
    bowl = bowling.bowling_summary(d).toPandas().set_index("bowler")
    for p in players:
        assert side.loc[p, "runs"] == bat.loc[p, "runs"]
        if p in bowl.index:
            assert side.loc[p, "bowl_wickets"] == bowl.loc[p, "wickets"]
        else:
            assert pd.isna(side.loc[p, "bowl_wickets"])
    careers = stacked_careers(d, players).toPandas()
    full = batting.career_trajectory(d).toPandas()
    expected = full[full.batsman.isin(players)]
    assert len(careers) == len(expected)
    assert careers.outs.sum() == expected.outs.sum()


def test_matrices_match_the_long_forms(spark, sf001):
    from creasekit.operators.matrices import head_to_head_matrix, to_matrix
    from creasekit.operators.teams import team_head_to_head
    from creasekit.operators.bowling import wicket_timing_matrix

    m = tables_from_folder(spark, sf001).matches
    grid = head_to_head_matrix(m).toPandas().set_index("team")
    long = team_head_to_head(m).toPandas()
    for r in long.itertuples():
        assert grid.loc[r.team_a, r.team_b] == pytest.approx(r.team_a_win_pct)
    assert all(pd.isna(grid.loc[t, t]) for t in grid.index if t in grid.columns)
    d = tables_from_folder(spark, sf001).deliveries
    wide = to_matrix(wicket_timing_matrix(d), "bowler", "over", "wickets", list(range(1, 21)), fill=0).toPandas()
    assert wide.shape[1] == 21
