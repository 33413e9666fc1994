"""Reference SQL for DuckDB, used to cross-check the Spark reports.

Each statement reads the raw tables (``match_sheets``, ``ball_by_ball``,
``team_aliases``, ``home_grounds``) registered as views, repeats the
cleaning in DuckDB's dialect, and computes one report. They are written
from the reports' definitions, not generated from the Spark plans.
"""

from __future__ import annotations

# White space as Spark's Unicode-aware \s sees it, in RE2 syntax.
_WS = r"[\s\pZ\x{0B}\x{85}]+"


def _sq(x: str) -> str:
    return f"trim(regexp_replace({x}, '{_WS}', ' ', 'g'))"


def _player(x: str) -> str:
    s = _sq(x)
    titled = (
        f"array_to_string(list_transform(range(1, length({s}) + 1), lambda i: CASE WHEN i = 1 OR NOT "
        f"regexp_matches(substr({s}, i - 1, 1), '\\pL') THEN upper(substr({s}, i, 1)) ELSE substr({s}, i, 1) END), '')"
    )
    return f"CASE WHEN regexp_matches({s}, '\\pL') AND lower({s}) = {s} THEN {titled} ELSE {s} END"


def _team(alias: str, x: str) -> str:
    return f"coalesce({alias}.team, {_sq(x)})"


CLEAN_TABLES_CTE = f"""
alias_map AS (
  SELECT lower({_sq('alias')}) AS k, min(team) AS team FROM team_aliases GROUP BY 1
),
sheets AS (SELECT DISTINCT * FROM match_sheets),
matches AS (
  SELECT CAST(s.id AS BIGINT) AS match_id, s.season,
    CASE WHEN regexp_matches(s.date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(substr(s.date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
    s.city, s.venue,
    {_team('a1', 's.team1')} AS team1, {_team('a2', 's.team2')} AS team2,
    {_team('a3', 's.toss_winner')} AS toss_winner, s.toss_decision,
    coalesce(a4.team, {_sq('s.winner')}, 'No Result') AS winner,
    s.result, s.result_margin, s.player_of_match, s.umpire1, s.umpire2, s.neutral_venue, s.match_type,
    s.super_over
  FROM sheets s
  LEFT JOIN alias_map a1 ON a1.k = lower({_sq('s.team1')})
  LEFT JOIN alias_map a2 ON a2.k = lower({_sq('s.team2')})
  LEFT JOIN alias_map a3 ON a3.k = lower({_sq('s.toss_winner')})
  LEFT JOIN alias_map a4 ON a4.k = lower({_sq('s.winner')})
),
lows AS (SELECT min(coalesce("over", 0)) AS mo, min(coalesce(ball, 0)) AS mb FROM ball_by_ball),
deliveries AS (
  SELECT CAST(b.match_id AS BIGINT) AS match_id, coalesce(b.inning, 0) AS inning,
    {_team('ab', 'b.batting_team')} AS batting_team, {_team('aw', 'b.bowling_team')} AS bowling_team,
    coalesce(b."over", 0) + CASE WHEN lows.mo = 0 THEN 1 ELSE 0 END AS "over",
    coalesce(b.ball, 0) + CASE WHEN lows.mb = 0 THEN 1 ELSE 0 END AS ball,
    {_player('b.batter')} AS batsman, {_player('b.bowler')} AS bowler, {_player('b.non_striker')} AS non_striker,
    coalesce(b.batsman_runs, 0) AS batsman_runs, coalesce(b.extra_runs, 0) AS extra_runs,
    coalesce(b.total_runs, 0) AS total_runs, coalesce(b.wide_runs, 0) AS wide_runs,
    coalesce(b.noball_runs, 0) AS noball_runs, coalesce(b.bye_runs, 0) AS bye_runs,
    coalesce(b.legbye_runs, 0) AS legbye_runs, coalesce(b.penalty_runs, 0) AS penalty_runs,
    b.extra_type, b.is_wicket, {_player('b.player_dismissed')} AS player_dismissed, b.dismissal_kind,
    {_player('b.fielder')} AS fielder, b.batsman_hand, b.received_at
  FROM ball_by_ball b CROSS JOIN lows
  LEFT JOIN alias_map ab ON ab.k = lower({_sq('b.batting_team')})
  LEFT JOIN alias_map aw ON aw.k = lower({_sq('b.bowling_team')})
),
d AS (
  SELECT x.*, m.season, m.venue, coalesce(m.winner, 'No Result') AS match_winner, m.team1, m.team2,
    m.toss_winner, m.toss_decision
  FROM deliveries x LEFT JOIN matches m ON m.match_id = x.match_id
)"""

_CREDITED = (
    "(is_wicket = 1 AND (dismissal_kind IS NULL OR dismissal_kind NOT IN "
    "('run out', 'retired hurt', 'retired out', 'obstructing the field')))"
)
_CREDITED_FOLDED = _CREDITED.replace("dismissal_kind NOT IN", "lower(dismissal_kind) NOT IN")
_LEGAL = "(wide_runs = 0 AND noball_runs = 0)"
_FACED = "(wide_runs = 0)"
_CONCEDED = "(total_runs - bye_runs - legbye_runs - penalty_runs)"


def _with(body: str) -> str:
    return f"WITH {CLEAN_TABLES_CTE},\n{body}"


_QUERIES = {
    "clean_matches": "SELECT * FROM matches",
    "season_top_scorer": """
per AS (SELECT season, batsman, CAST(sum(batsman_runs) AS BIGINT) AS total_runs FROM d GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY season ORDER BY total_runs DESC, batsman) AS rn FROM per)
SELECT season, batsman, total_runs FROM ranked WHERE rn = 1""",
    "consistency_index": f"""
inn AS (SELECT batsman, match_id, inning, sum(batsman_runs) AS runs, count(*) FILTER (WHERE {_FACED}) AS balls
        FROM d GROUP BY ALL),
agg AS (SELECT batsman, avg(runs) AS avg_runs, stddev_pop(runs) AS stddev_runs, sum(runs) AS r, sum(balls) AS b,
        count(*) AS innings FROM inn GROUP BY batsman HAVING count(*) >= 50)
SELECT batsman, avg_runs, stddev_runs, CASE WHEN stddev_runs <> 0 THEN avg_runs / stddev_runs END AS consistency_index,
  CASE WHEN b <> 0 THEN 100.0 * r / b END AS strike_rate, innings FROM agg""",
    "strike_rate_by_phase": f"""
agg AS (SELECT batsman,
  sum(batsman_runs) FILTER (WHERE "over" BETWEEN 1 AND 6) AS pr, count(*) FILTER (WHERE "over" BETWEEN 1 AND 6 AND {_FACED}) AS pb,
  sum(batsman_runs) FILTER (WHERE "over" BETWEEN 7 AND 15) AS mr, count(*) FILTER (WHERE "over" BETWEEN 7 AND 15 AND {_FACED}) AS mb,
  sum(batsman_runs) FILTER (WHERE "over" BETWEEN 16 AND 20) AS dr, count(*) FILTER (WHERE "over" BETWEEN 16 AND 20 AND {_FACED}) AS db,
  count(*) FILTER (WHERE {_FACED}) AS total_balls FROM d GROUP BY batsman)
SELECT batsman, CASE WHEN pb > 0 THEN 100.0 * pr / pb END AS powerplay_sr, CASE WHEN mb > 0 THEN 100.0 * mr / mb END AS middle_sr,
  CASE WHEN db > 0 THEN 100.0 * dr / db END AS death_sr, total_balls FROM agg WHERE total_balls >= 200""",
    "boundary_analysis": """
agg AS (SELECT batsman, count(*) FILTER (WHERE batsman_runs = 4) AS fours, count(*) FILTER (WHERE batsman_runs = 6) AS sixes,
  CAST(sum(batsman_runs) AS BIGINT) AS total_runs, count(DISTINCT (match_id, inning)) AS innings FROM d GROUP BY batsman)
SELECT batsman, fours, sixes, CASE WHEN total_runs <> 0 THEN 100.0 * (4 * fours + 6 * sixes) / total_runs END AS boundary_percentage,
  (fours + sixes) / innings AS avg_boundaries_per_innings, total_runs FROM agg""",
    "batting_vs_teams": f"""
inn AS (SELECT batsman, bowling_team, match_id, inning, sum(batsman_runs) AS runs, count(*) FILTER (WHERE {_FACED}) AS balls
        FROM d GROUP BY ALL)
SELECT batsman, bowling_team AS opposition, avg(runs) AS avg_runs,
  CASE WHEN sum(balls) > 0 THEN 100.0 * sum(runs) / sum(balls) END AS strike_rate, count(*) AS innings
FROM inn GROUP BY batsman, bowling_team HAVING count(*) >= 3""",
    "score_brackets": """
inn AS (SELECT batsman, match_id, inning, sum(batsman_runs) AS runs FROM d GROUP BY ALL)
SELECT batsman, count(*) AS innings,
  100.0 * count(*) FILTER (WHERE runs <= 10) / count(*) AS pct_0_10,
  100.0 * count(*) FILTER (WHERE runs BETWEEN 11 AND 30) / count(*) AS pct_11_30,
  100.0 * count(*) FILTER (WHERE runs BETWEEN 31 AND 50) / count(*) AS pct_31_50,
  100.0 * count(*) FILTER (WHERE runs BETWEEN 51 AND 99) / count(*) AS pct_50_99,
  100.0 * count(*) FILTER (WHERE runs >= 100) / count(*) AS pct_100_plus
FROM inn GROUP BY batsman HAVING count(*) >= 30""",
    "early_wicket_impact": """
inn AS (SELECT match_id, inning, batting_team, sum(total_runs) AS final_score FROM d GROUP BY ALL),
fw AS (SELECT match_id, inning, min("over") AS o FROM d WHERE is_wicket = 1 GROUP BY ALL),
x AS (SELECT i.final_score, CASE WHEN fw.o IS NULL THEN 'No Wicket' WHEN fw.o <= 3 THEN '1-3'
        WHEN fw.o <= 6 THEN '4-6' ELSE '7+' END AS wicket_bucket
      FROM inn i LEFT JOIN fw USING (match_id, inning))
SELECT wicket_bucket, avg(final_score) AS avg_final_score, count(*) AS innings FROM x GROUP BY wicket_bucket""",
    "first_wicket_phase_impact": """
inn AS (SELECT match_id, inning, sum(total_runs) AS final_score,
  coalesce(min("over") FILTER (WHERE is_wicket = 1), 20) AS fw FROM d GROUP BY ALL)
SELECT CASE WHEN fw BETWEEN 1 AND 6 THEN 'early' WHEN fw BETWEEN 7 AND 15 THEN 'middle' ELSE 'late' END AS wicket_bucket,
  avg(final_score) AS avg_final_score, count(*) AS innings FROM inn GROUP BY 1""",
    "dismissal_breakdown": """
top AS (SELECT batsman FROM d GROUP BY batsman ORDER BY sum(batsman_runs) DESC, batsman LIMIT 30),
o AS (SELECT player_dismissed AS batsman, CASE
    WHEN lower(coalesce(dismissal_kind, '')) LIKE '%bowled%' THEN 'bowled'
    WHEN lower(coalesce(dismissal_kind, '')) LIKE '%caught%' THEN 'caught'
    WHEN lower(coalesce(dismissal_kind, '')) LIKE '%lbw%' THEN 'lbw'
    WHEN lower(coalesce(dismissal_kind, '')) LIKE '%run out%' THEN 'run out'
    WHEN lower(coalesce(dismissal_kind, '')) LIKE '%stumped%' THEN 'stumped' ELSE 'other' END AS cls
  FROM d WHERE player_dismissed IN (SELECT batsman FROM top))
SELECT batsman, 100.0 * count(*) FILTER (WHERE cls = 'bowled') / count(*) AS bowled_pct,
  100.0 * count(*) FILTER (WHERE cls = 'caught') / count(*) AS caught_pct,
  100.0 * count(*) FILTER (WHERE cls = 'lbw') / count(*) AS lbw_pct,
  100.0 * count(*) FILTER (WHERE cls = 'run out') / count(*) AS run_out_pct,
  100.0 * count(*) FILTER (WHERE cls = 'stumped') / count(*) AS stumped_pct, count(*) AS dismissals
FROM o GROUP BY batsman""",
    "runs_by_season": """
x AS (SELECT 1)
SELECT batsman, season, CAST(sum(batsman_runs) AS BIGINT) AS runs FROM d WHERE season IS NOT NULL GROUP BY ALL""",
    "career_trajectory": f"""
inn AS (SELECT batsman, season, match_id, inning, sum(batsman_runs) AS runs, count(*) FILTER (WHERE {_LEGAL}) AS balls
        FROM d WHERE season IS NOT NULL GROUP BY ALL),
per AS (SELECT batsman, season, CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(balls) AS BIGINT) AS balls, count(*) AS innings
        FROM inn GROUP BY ALL),
o AS (SELECT player_dismissed AS batsman, season, count(*) AS outs FROM d
      WHERE season IS NOT NULL AND player_dismissed IS NOT NULL GROUP BY ALL)
SELECT p.batsman, p.season, runs, balls, innings, coalesce(outs, 0) AS outs,
  CASE WHEN coalesce(outs, 0) > 0 THEN runs / outs END AS average,
  CASE WHEN balls > 0 THEN 100.0 * runs / balls END AS strike_rate
FROM per p LEFT JOIN o USING (batsman, season)""",
    "top_run_scorers": """
bt AS (SELECT batsman, batting_team, sum(batsman_runs) AS r FROM d GROUP BY ALL),
tot AS (SELECT batsman, CAST(sum(r) AS BIGINT) AS total_runs,
        arg_min(batting_team, (-r, batting_team)) AS team FROM bt GROUP BY batsman)
SELECT batsman, total_runs, team FROM tot ORDER BY total_runs DESC, batsman LIMIT 15""",
    "batter_card": f"""
inn AS (SELECT batsman, match_id, inning, sum(batsman_runs) AS runs, count(*) FILTER (WHERE {_FACED}) AS balls
        FROM d GROUP BY ALL),
agg AS (SELECT batsman, count(DISTINCT match_id) AS matches, CAST(sum(runs) AS BIGINT) AS runs, sum(balls) AS balls,
        count(*) FILTER (WHERE runs BETWEEN 50 AND 99) AS fifties, count(*) FILTER (WHERE runs >= 100) AS hundreds
        FROM inn GROUP BY batsman),
o AS (SELECT player_dismissed AS batsman, count(*) AS outs FROM d WHERE player_dismissed IS NOT NULL GROUP BY 1)
SELECT a.batsman, matches, runs, CASE WHEN coalesce(outs, 0) > 0 THEN runs / outs ELSE 0 END AS average,
  CASE WHEN balls > 0 THEN 100.0 * runs / balls ELSE 0 END AS strike_rate, fifties, hundreds
FROM agg a LEFT JOIN o USING (batsman)""",
    "top_partnerships": f"""
p AS (SELECT CASE WHEN batsman <= non_striker THEN batsman ELSE non_striker END AS batter1,
             CASE WHEN batsman <= non_striker THEN non_striker ELSE batsman END AS batter2, batsman_runs, wide_runs FROM d),
agg AS (SELECT batter1, batter2, CAST(sum(batsman_runs) AS BIGINT) AS runs, count(*) FILTER (WHERE {_FACED}) AS balls
        FROM p GROUP BY ALL)
SELECT batter1, batter2, runs, balls, CASE WHEN balls > 0 THEN 100.0 * runs / balls END AS strike_rate
FROM agg ORDER BY runs DESC, batter1, batter2 LIMIT 20""",
    "season_top_wicket_taker": f"""
per AS (SELECT season, bowler, count(*) FILTER (WHERE {_CREDITED}) AS wickets FROM d GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY season ORDER BY wickets DESC, bowler) AS rn FROM per)
SELECT season, bowler, wickets FROM ranked WHERE rn = 1""",
    "economy_by_phase": f"""
agg AS (SELECT bowler,
  sum({_CONCEDED}) FILTER (WHERE "over" BETWEEN 1 AND 6) AS pr, count(*) FILTER (WHERE "over" BETWEEN 1 AND 6 AND {_LEGAL}) AS pb,
  sum({_CONCEDED}) FILTER (WHERE "over" BETWEEN 7 AND 15) AS mr, count(*) FILTER (WHERE "over" BETWEEN 7 AND 15 AND {_LEGAL}) AS mb,
  sum({_CONCEDED}) FILTER (WHERE "over" BETWEEN 16 AND 20) AS dr, count(*) FILTER (WHERE "over" BETWEEN 16 AND 20 AND {_LEGAL}) AS db,
  count(*) FILTER (WHERE {_LEGAL}) AS balls FROM d GROUP BY bowler)
SELECT bowler, CASE WHEN pb > 0 THEN 6.0 * pr / pb END AS powerplay_economy, CASE WHEN mb > 0 THEN 6.0 * mr / mb END AS middle_economy,
  CASE WHEN db > 0 THEN 6.0 * dr / db END AS death_economy, balls FROM agg WHERE balls >= 200""",
    "dot_ball_percentage": f"""
agg AS (SELECT bowler, count(*) FILTER (WHERE total_runs = 0) AS dots, sum({_CONCEDED}) AS runs,
  count(*) FILTER (WHERE {_CREDITED}) AS wickets, count(*) FILTER (WHERE {_LEGAL}) AS balls FROM d GROUP BY bowler)
SELECT bowler, 100.0 * dots / balls AS dot_ball_pct, 6.0 * runs / balls AS economy, wickets, balls FROM agg WHERE balls >= 200""",
    "death_specialists": f"""
agg AS (SELECT bowler, count(*) FILTER (WHERE {_LEGAL}) AS balls, sum({_CONCEDED}) AS runs,
  count(*) FILTER (WHERE {_CREDITED}) AS wickets, count(*) FILTER (WHERE total_runs = 0) AS dots
  FROM d WHERE "over" BETWEEN 16 AND 20 GROUP BY bowler)
SELECT bowler, 6.0 * runs / balls AS death_economy, wickets, 100.0 * dots / balls AS dot_ball_pct,
  runs / (balls / 6.0) AS avg_runs_per_over, balls / 6.0 AS overs FROM agg WHERE balls / 6.0 >= 20""",
    "bowling_vs_hand": f"""
agg AS (SELECT bowler, batsman_hand AS hand, sum({_CONCEDED}) AS runs, count(*) FILTER (WHERE {_CREDITED}) AS wickets,
  count(*) FILTER (WHERE {_LEGAL}) AS balls FROM d WHERE batsman_hand IS NOT NULL GROUP BY ALL)
SELECT bowler, hand, CASE WHEN balls > 0 THEN 6.0 * runs / balls END AS economy, wickets, balls FROM agg WHERE balls >= 100""",
    "bowling_discipline": """
agg AS (SELECT bowler, count(*) AS total_balls, count(*) FILTER (WHERE wide_runs > 0) AS wide_balls,
  count(*) FILTER (WHERE noball_runs > 0) AS noballs FROM d GROUP BY bowler)
SELECT bowler, 100.0 * (wide_balls + noballs) / total_balls AS discipline_score, total_balls, wide_balls, noballs
FROM agg WHERE total_balls >= 200""",
    "wickets_by_over": f"""
x AS (SELECT 1)
SELECT bowler, "over" AS over_number, count(*) AS wickets FROM d WHERE {_CREDITED} GROUP BY ALL""",
    "most_expensive_overs": f"""
pb AS (SELECT match_id, inning, "over", bowler, batsman, sum({_CONCEDED}) AS c, sum(batsman_runs) AS r FROM d GROUP BY ALL),
po AS (SELECT match_id, inning, "over", bowler, CAST(sum(c) AS BIGINT) AS runs_conceded,
       arg_min(batsman, (-r, batsman)) AS batsman FROM pb GROUP BY ALL)
SELECT match_id, inning, "over", bowler, batsman, runs_conceded FROM po
ORDER BY runs_conceded DESC, match_id, inning, "over", bowler LIMIT 30""",
    "powerplay_vs_death": f"""
agg AS (SELECT bowler,
  count(*) FILTER (WHERE "over" BETWEEN 1 AND 6 AND {_LEGAL}) AS pb, sum({_CONCEDED}) FILTER (WHERE "over" BETWEEN 1 AND 6) AS pr,
  count(*) FILTER (WHERE "over" BETWEEN 1 AND 6 AND {_CREDITED}) AS pw,
  count(*) FILTER (WHERE "over" BETWEEN 16 AND 20 AND {_LEGAL}) AS db, sum({_CONCEDED}) FILTER (WHERE "over" BETWEEN 16 AND 20) AS dr,
  count(*) FILTER (WHERE "over" BETWEEN 16 AND 20 AND {_CREDITED}) AS dw FROM d GROUP BY bowler)
SELECT bowler, 6.0 * pr / pb AS powerplay_economy, 6.0 * dr / db AS death_economy, pw AS powerplay_wickets,
  dw AS death_wickets, pb / 6.0 AS powerplay_overs, db / 6.0 AS death_overs
FROM agg WHERE pb / 6.0 >= 20 AND db / 6.0 >= 20""",
    "wicket_type_counts": """
x AS (SELECT 1)
SELECT bowler, dismissal_kind, count(*) AS wickets FROM d WHERE is_wicket = 1 AND dismissal_kind IS NOT NULL GROUP BY ALL""",
    "economy_pressure_index": f"""
agg AS (SELECT bowler, CAST(sum({_CONCEDED}) AS BIGINT) AS runs_conceded, count(*) FILTER (WHERE {_LEGAL}) AS legal_balls,
  count(*) FILTER (WHERE total_runs = 0) AS dot_balls FROM d GROUP BY bowler HAVING count(*) FILTER (WHERE {_LEGAL}) >= 200)
SELECT bowler, runs_conceded, legal_balls, dot_balls, 6.0 * runs_conceded / legal_balls AS economy,
  100.0 * dot_balls / legal_balls AS dot_ball_pct,
  (6.0 * runs_conceded / legal_balls) * (1 - (100.0 * dot_balls / legal_balls) / 100) AS economy_pressure_index FROM agg""",
    "top_wicket_takers": f"""
x AS (SELECT 1)
SELECT bowler, count(*) FILTER (WHERE {_CREDITED}) AS wickets FROM d GROUP BY bowler ORDER BY wickets DESC, bowler LIMIT 15""",
    "bowler_card": f"""
agg AS (SELECT bowler, count(DISTINCT match_id) AS matches, count(*) FILTER (WHERE is_wicket = 1) AS wickets,
  count(*) FILTER (WHERE {_LEGAL}) AS balls, sum({_CONCEDED}) AS runs FROM d GROUP BY bowler)
SELECT bowler, matches, wickets, CASE WHEN balls > 0 THEN 6.0 * runs / balls ELSE 0 END AS economy,
  CASE WHEN wickets > 0 THEN runs / wickets ELSE 0 END AS average,
  CASE WHEN wickets > 0 THEN balls / wickets ELSE 0 END AS strike_rate FROM agg""",
    "wickets_by_season": """
x AS (SELECT 1)
SELECT bowler, season, CAST(sum(is_wicket) AS BIGINT) AS wickets FROM d WHERE season IS NOT NULL GROUP BY ALL""",
    "bowling_summary": f"""
agg AS (SELECT bowler, count(DISTINCT match_id) AS matches, count(*) FILTER (WHERE {_LEGAL}) AS legal_balls,
  CAST(sum({_CONCEDED}) AS BIGINT) AS runs_conceded, count(*) FILTER (WHERE {_CREDITED_FOLDED}) AS wickets,
  count(*) FILTER (WHERE total_runs = 0 AND {_LEGAL}) AS dot_balls FROM d GROUP BY bowler)
SELECT bowler, matches, legal_balls, runs_conceded, wickets, dot_balls, legal_balls / 6.0 AS overs,
  CASE WHEN legal_balls > 0 THEN 6.0 * runs_conceded / legal_balls END AS economy,
  CASE WHEN wickets > 0 THEN runs_conceded / wickets END AS average,
  CASE WHEN wickets > 0 THEN legal_balls / wickets END AS strike_rate,
  CASE WHEN legal_balls > 0 THEN 100.0 * dot_balls / legal_balls END AS dot_ball_pct FROM agg""",
    "toss_impact": """
bf AS (SELECT *, CASE WHEN lower(toss_decision) = 'bat' THEN toss_winner
        WHEN lower(toss_decision) = 'field' THEN CASE WHEN toss_winner = team1 THEN team2 ELSE team1 END END AS batting_first,
       CASE WHEN neutral_venue = 1 THEN 'neutral' ELSE 'home' END AS venue_type FROM matches),
r AS (SELECT batting_first AS team, venue_type, 'bat_first' AS role, winner FROM bf
      UNION ALL SELECT CASE WHEN batting_first = team1 THEN team2 ELSE team1 END, venue_type, 'chase', winner FROM bf)
SELECT team, venue_type, role, count(*) AS matches, count(*) FILTER (WHERE team = winner) AS wins,
  100.0 * count(*) FILTER (WHERE team = winner) / count(*) AS win_rate FROM r GROUP BY ALL""",
    "powerplay_vs_outcome": """
pp AS (SELECT match_id, season, batting_team, inning, sum(total_runs) AS runs, max(match_winner) AS w
       FROM d WHERE "over" BETWEEN 1 AND 6 GROUP BY match_id, season, batting_team, inning)
SELECT season, CASE WHEN batting_team = w THEN 'win' ELSE 'loss' END AS outcome, avg(runs) AS avg_powerplay_runs,
  count(*) AS innings FROM pp GROUP BY ALL""",
    "toss_decision_trend": """
x AS (SELECT 1)
SELECT season, count(*) AS matches, 100.0 * count(*) FILTER (WHERE lower(toss_decision) = 'field') / count(*) AS field_first_pct
FROM matches GROUP BY season""",
    "run_rate_by_over": """
per AS (SELECT match_id, season, "over", batting_team, sum(total_runs) AS runs, max(match_winner) AS w FROM d
        GROUP BY match_id, season, "over", batting_team)
SELECT "over", CASE WHEN batting_team = w THEN 'win' ELSE 'loss' END AS outcome, avg(runs) AS avg_runs_per_over,
  count(*) AS overs FROM per GROUP BY ALL""",
    "team_head_to_head": """
r AS (SELECT team1 AS team_a, team2 AS team_b, winner FROM matches UNION ALL SELECT team2, team1, winner FROM matches)
SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE team_a = winner) AS team_a_wins,
  100.0 * count(*) FILTER (WHERE team_a = winner) / count(*) AS team_a_win_pct FROM r WHERE team_a <> team_b GROUP BY ALL""",
    "season_trends": """
per AS (SELECT season, match_id, sum(total_runs) AS runs, sum(is_wicket) AS wickets,
  sum(CASE WHEN batsman_runs IN (4, 6) THEN batsman_runs ELSE 0 END) AS b FROM d WHERE season IS NOT NULL GROUP BY ALL)
SELECT season, avg(runs) AS avg_runs_per_match, avg(wickets) AS avg_wickets_per_match,
  CASE WHEN sum(runs) <> 0 THEN 100.0 * sum(b) / sum(runs) END AS boundary_pct FROM per GROUP BY season""",
    "toss_win_conversion": """
x AS (SELECT 1)
SELECT toss_winner, toss_decision, count(*) AS matches, 100.0 * count(*) FILTER (WHERE winner = toss_winner) / count(*) AS win_pct
FROM matches WHERE toss_decision IS NOT NULL GROUP BY ALL""",
    "venue_first_innings_average": """
f AS (SELECT match_id, sum(total_runs) AS first FROM d WHERE inning = 1 GROUP BY match_id)
SELECT venue, avg(first) AS venue_avg_score FROM matches LEFT JOIN f USING (match_id) GROUP BY venue""",
    "chase_success_by_target": """
t AS (SELECT match_id, inning, batting_team, sum(total_runs) AS total FROM d GROUP BY ALL),
x AS (SELECT a.total + 1 AS target, b.batting_team AS chaser, m.winner FROM t a JOIN t b ON a.match_id = b.match_id
      AND a.inning = 1 AND b.inning = 2 JOIN matches m ON m.match_id = a.match_id)
SELECT CASE WHEN target < 140 THEN '<140' WHEN target <= 150 THEN '140-150' WHEN target <= 160 THEN '151-160'
  WHEN target <= 170 THEN '161-170' WHEN target <= 180 THEN '171-180' WHEN target <= 190 THEN '181-190'
  WHEN target <= 200 THEN '191-200' ELSE '200+' END AS target_bucket, count(*) AS matches,
  100.0 * count(*) FILTER (WHERE winner = chaser) / count(*) AS chase_success_rate FROM x GROUP BY 1""",
    "rivalry_record": """
r AS (SELECT CASE WHEN team1 < team2 THEN team1 ELSE team2 END AS team_low,
             CASE WHEN team1 < team2 THEN team2 ELSE team1 END AS team_high, winner FROM matches WHERE team1 <> team2)
SELECT team_low, team_high, winner AS team, count(*) AS wins FROM r GROUP BY ALL""",
    "rivalry_venues": """
r AS (SELECT CASE WHEN team1 < team2 THEN team1 ELSE team2 END AS team_low,
             CASE WHEN team1 < team2 THEN team2 ELSE team1 END AS team_high, venue, winner FROM matches WHERE team1 <> team2)
SELECT team_low, team_high, venue, winner, count(*) AS wins FROM r GROUP BY ALL""",
    "rivalry_biggest_wins": """
r AS (SELECT CASE WHEN team1 < team2 THEN team1 ELSE team2 END AS team_low,
             CASE WHEN team1 < team2 THEN team2 ELSE team1 END AS team_high, winner, result_margin
      FROM matches WHERE team1 <> team2)
SELECT team_low, team_high, winner AS team, max(result_margin) AS biggest_margin FROM r GROUP BY ALL""",
    "season_champions": """
f AS (SELECT * FROM matches WHERE lower(match_type) = 'final'),
last AS (SELECT season, winner, row_number() OVER (PARTITION BY season ORDER BY date DESC NULLS FIRST, match_id DESC) AS rn
         FROM matches WHERE season IS NOT NULL)
SELECT DISTINCT season, winner AS champion FROM f WHERE season IS NOT NULL
UNION ALL
SELECT season, winner FROM last WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM f)""",
    "home_away_by_city": """
r AS (SELECT team1 AS team, match_id, city, winner FROM matches UNION ALL SELECT team2, match_id, city, winner FROM matches),
x AS (SELECT r.*, CASE WHEN EXISTS (SELECT 1 FROM home_grounds h WHERE h.team = r.team AND h.city = r.city)
        THEN 'home' ELSE 'away' END AS home_away FROM r)
SELECT team, home_away, count(DISTINCT match_id) AS matches, count(DISTINCT match_id) FILTER (WHERE team = winner) AS wins,
  100.0 * count(DISTINCT match_id) FILTER (WHERE team = winner) / count(DISTINCT match_id) AS win_rate FROM x GROUP BY ALL""",
    "filter_by_season": """
x AS (SELECT 1)
SELECT match_id, inning, "over", ball, batsman, bowler, total_runs, season FROM d""",
    "dimension_values": """
x AS (SELECT 1)
SELECT DISTINCT * FROM (
  SELECT 'season' AS dimension, season AS value FROM matches UNION ALL SELECT 'batter', batsman FROM d
  UNION ALL SELECT 'bowler', bowler FROM d UNION ALL SELECT 'team', team1 FROM matches
  UNION ALL SELECT 'team', team2 FROM matches UNION ALL SELECT 'venue', venue FROM matches) WHERE value IS NOT NULL""",
}

_CLASS = """CASE
    WHEN lower(coalesce(dismissal_kind, '')) LIKE '%bowled%' THEN 'bowled'
    WHEN lower(coalesce(dismissal_kind, '')) LIKE '%caught%' THEN 'caught'
    WHEN lower(coalesce(dismissal_kind, '')) LIKE '%lbw%' THEN 'lbw'
    WHEN lower(coalesce(dismissal_kind, '')) LIKE '%run out%' THEN 'run out'
    WHEN lower(coalesce(dismissal_kind, '')) LIKE '%stumped%' THEN 'stumped' ELSE 'other' END"""

_PHASES = "(VALUES ('Powerplay', 1, 6), ('Middle', 7, 15), ('Death', 16, 20)) ph(phase, lo, hi)"

_BATTING_SUMMARY = f"""
inn AS (SELECT batsman, match_id, inning, sum(batsman_runs) AS runs, count(*) FILTER (WHERE {_LEGAL}) AS legal,
  sum(CASE WHEN batsman_runs IN (4, 6) THEN batsman_runs ELSE 0 END) AS b,
  coalesce(sum(batsman_runs) FILTER (WHERE "over" BETWEEN 1 AND 6), 0) AS ppr,
  count(*) FILTER (WHERE "over" BETWEEN 1 AND 6 AND {_LEGAL}) AS ppb,
  coalesce(sum(batsman_runs) FILTER (WHERE "over" BETWEEN 7 AND 15), 0) AS mr,
  count(*) FILTER (WHERE "over" BETWEEN 7 AND 15 AND {_LEGAL}) AS mb,
  coalesce(sum(batsman_runs) FILTER (WHERE "over" BETWEEN 16 AND 20), 0) AS dr,
  count(*) FILTER (WHERE "over" BETWEEN 16 AND 20 AND {_LEGAL}) AS db
  FROM d GROUP BY ALL),
agg AS (SELECT batsman, count(DISTINCT match_id) AS matches, CAST(sum(runs) AS BIGINT) AS runs,
  CAST(sum(legal) AS BIGINT) AS balls, CAST(sum(b) AS BIGINT) AS boundary_runs, count(*) AS innings,
  avg(runs) AS avg_runs, stddev_samp(runs) AS std_runs, count(*) FILTER (WHERE runs BETWEEN 50 AND 99) AS fifties,
  count(*) FILTER (WHERE runs >= 100) AS hundreds, sum(ppr) AS ppr, sum(ppb) AS ppb, sum(mr) AS mr, sum(mb) AS mb,
  sum(dr) AS dr, sum(db) AS db FROM inn GROUP BY batsman),
o AS (SELECT player_dismissed AS batsman, count(*) AS outs FROM d WHERE player_dismissed IS NOT NULL GROUP BY 1),
bs AS (SELECT a.batsman, matches, runs, balls, boundary_runs, innings, avg_runs, std_runs, fifties, hundreds,
  coalesce(outs, 0) AS outs,
  CASE WHEN ppb > 0 THEN 100.0 * ppr / ppb END AS powerplay_sr, CASE WHEN mb > 0 THEN 100.0 * mr / mb END AS middle_sr,
  CASE WHEN db > 0 THEN 100.0 * dr / db END AS death_sr,
  CASE WHEN coalesce(outs, 0) > 0 THEN runs / outs END AS average,
  CASE WHEN balls > 0 THEN 100.0 * runs / balls END AS strike_rate,
  CASE WHEN runs <> 0 THEN 100.0 * boundary_runs / runs END AS boundary_pct,
  CASE WHEN std_runs <> 0 THEN avg_runs / std_runs END AS consistency
  FROM agg a LEFT JOIN o USING (batsman))"""

_TEAM_ROWS = """tr AS (SELECT team1 AS team, * FROM matches UNION ALL SELECT team2 AS team, * FROM matches)"""

_RIVALS = """r AS (SELECT *, CASE WHEN team1 < team2 THEN team1 ELSE team2 END AS team_low,
  CASE WHEN team1 < team2 THEN team2 ELSE team1 END AS team_high FROM matches WHERE team1 <> team2)"""

_TIMELINE = _RIVALS + """,
k AS (SELECT *, row_number() OVER (PARTITION BY team_low, team_high ORDER BY date DESC NULLS FIRST, match_id DESC) AS rn
      FROM r),
kept AS (SELECT *, count(*) OVER (PARTITION BY team_low, team_high) AS n FROM k WHERE rn <= 10),
tl AS (SELECT team_low, team_high, CAST(n - rn + 1 AS INTEGER) AS meeting, match_id, season, date, venue, toss_winner,
  toss_decision, winner, result_margin FROM kept)"""

_CHAMPIONS = """f AS (SELECT * FROM matches WHERE lower(match_type) = 'final'),
last AS (SELECT season, winner, row_number() OVER (PARTITION BY season ORDER BY date DESC NULLS FIRST, match_id DESC) AS rn
         FROM matches WHERE season IS NOT NULL),
ch AS (SELECT DISTINCT season, winner AS champion FROM f WHERE season IS NOT NULL
       UNION ALL SELECT season, winner FROM last WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM f))"""

_VENUE_AVG = """fi AS (SELECT match_id, sum(total_runs) AS first FROM d WHERE inning = 1 GROUP BY match_id),
va AS (SELECT venue, avg(first) AS venue_avg_score FROM matches LEFT JOIN fi USING (match_id) GROUP BY venue)"""

_MERGED = """mg AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY match_id, inning, "over", ball
         ORDER BY received_at DESC) AS rn FROM ball_by_ball) WHERE rn = 1)"""

_QUERIES_MORE = {
    "clean_deliveries": "x AS (SELECT 1)\nSELECT * FROM deliveries",
    "load_tables": """x AS (SELECT 1)
SELECT match_id, inning, "over", ball, batting_team, bowling_team, batsman, non_striker, bowler, batsman_runs, extra_runs,
  total_runs, wide_runs, noball_runs, bye_runs, legbye_runs, penalty_runs, extra_type, is_wicket, player_dismissed,
  dismissal_kind, fielder, batsman_hand, received_at, season, venue, match_winner, team1, team2, toss_winner,
  toss_decision FROM d""",
    "merge_ball_corrections": _MERGED + """
SELECT match_id, inning, "over", ball, batter, bowler, batsman_runs, total_runs, is_wicket, received_at FROM mg""",
    "live_innings_scoreboard": _MERGED + """
SELECT match_id, inning, CAST(sum(coalesce(total_runs, 0)) AS BIGINT) AS runs, CAST(sum(is_wicket) AS BIGINT) AS wickets,
  count(*) FILTER (WHERE coalesce(wide_runs, 0) = 0 AND coalesce(noball_runs, 0) = 0) AS legal_balls,
  max(received_at) AS last_received_at FROM mg GROUP BY ALL""",
    "live_batting_scorecard": _MERGED + f""",
c AS (SELECT match_id, inning, {_player('batter')} AS b, {_player('player_dismissed')} AS pd, batsman_runs, wide_runs,
      dismissal_kind, received_at FROM mg),
names AS (SELECT match_id, inning, b AS batsman FROM c WHERE b IS NOT NULL
          UNION SELECT match_id, inning, pd FROM c WHERE pd IS NOT NULL),
bat AS (SELECT match_id, inning, b AS batsman, sum(coalesce(batsman_runs, 0)) AS runs,
        count(*) FILTER (WHERE coalesce(wide_runs, 0) = 0) AS balls, count(*) FILTER (WHERE batsman_runs = 4) AS fours,
        count(*) FILTER (WHERE batsman_runs = 6) AS sixes FROM c WHERE b IS NOT NULL GROUP BY ALL),
outs AS (SELECT match_id, inning, pd AS batsman, arg_max(dismissal_kind, received_at) AS how_out FROM c
         WHERE pd IS NOT NULL GROUP BY ALL)
SELECT n.match_id, n.inning, n.batsman, CAST(coalesce(runs, 0) AS BIGINT), coalesce(balls, 0), coalesce(fours, 0),
  coalesce(sixes, 0), how_out FROM names n LEFT JOIN bat USING (match_id, inning, batsman)
  LEFT JOIN outs USING (match_id, inning, batsman)""",
    "batting_summary": _BATTING_SUMMARY + "\nSELECT * FROM bs",
    "player_radar": _BATTING_SUMMARY + """,
long AS (SELECT batsman, innings, 'average' AS metric, average AS raw FROM bs
  UNION ALL SELECT batsman, innings, 'strike_rate', strike_rate FROM bs
  UNION ALL SELECT batsman, innings, 'boundary_pct', boundary_pct FROM bs
  UNION ALL SELECT batsman, innings, 'consistency', consistency FROM bs
  UNION ALL SELECT batsman, innings, 'powerplay_sr', powerplay_sr FROM bs
  UNION ALL SELECT batsman, innings, 'death_sr', death_sr FROM bs),
rng AS (SELECT metric, min(raw) AS lo, max(raw) AS hi FROM long WHERE innings >= 30 AND raw IS NOT NULL GROUP BY metric)
SELECT batsman, metric, CASE WHEN raw IS NULL OR lo IS NULL OR hi = lo THEN 0.0 ELSE 100.0 * (raw - lo) / (hi - lo) END
FROM long LEFT JOIN rng USING (metric)""",
    "consistency_profile": """
inn AS (SELECT batsman, match_id, inning, sum(batsman_runs) AS runs FROM d GROUP BY ALL),
agg AS (SELECT batsman, avg(runs) AS avg_runs, stddev_samp(runs) AS std_runs, count(*) AS innings FROM inn
        GROUP BY batsman HAVING count(*) >= 50),
ci AS (SELECT *, CASE WHEN std_runs <> 0 THEN avg_runs / std_runs END AS consistency_index FROM agg),
tm AS (SELECT batsman, arg_min(batting_team, (-r, batting_team)) AS batting_team
       FROM (SELECT batsman, batting_team, sum(batsman_runs) AS r FROM d GROUP BY ALL) GROUP BY batsman),
top AS (SELECT batsman FROM ci WHERE consistency_index IS NOT NULL ORDER BY consistency_index DESC, batsman LIMIT 10)
SELECT c.batsman, avg_runs, std_runs, innings, consistency_index, tm.batting_team,
  c.batsman IN (SELECT batsman FROM top) AS top10 FROM ci c LEFT JOIN tm USING (batsman)""",
    "innings_histogram": """
inn AS (SELECT batsman, match_id, inning, sum(batsman_runs) AS runs FROM d GROUP BY ALL),
rg AS (SELECT batsman, min(runs) AS lo, max(runs) AS hi FROM inn GROUP BY batsman),
x AS (SELECT i.batsman, lo, (hi - lo) / 25.0 AS width,
  CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((runs - lo) / ((hi - lo) / 25.0)) AS INTEGER), 24) END AS bin
  FROM inn i JOIN rg USING (batsman))
SELECT batsman, bin, lo + bin * width AS bin_start, lo + bin * width + width AS bin_end, count(*) AS innings
FROM x GROUP BY batsman, bin, lo, width""",
    "career_year_curve": f"""
inn AS (SELECT batsman, season, match_id, inning, sum(batsman_runs) AS runs, count(*) FILTER (WHERE {_LEGAL}) AS balls
        FROM d WHERE season IS NOT NULL GROUP BY ALL),
per AS (SELECT batsman, season, sum(runs) AS runs, sum(balls) AS balls, count(*) AS innings FROM inn GROUP BY ALL),
num AS (SELECT *, row_number() OVER (PARTITION BY batsman ORDER BY season) AS cy FROM per)
SELECT CAST(cy AS INTEGER) AS career_year, avg(runs) AS avg_runs,
  CASE WHEN sum(balls) > 0 THEN 100.0 * sum(runs) / sum(balls) END AS strike_rate, CAST(sum(innings) AS BIGINT) AS innings
FROM num GROUP BY cy""",
    "phase_strike_rate_matrix": f"""
fb AS (SELECT batsman, count(*) FILTER (WHERE {_FACED}) AS n FROM d GROUP BY batsman),
top AS (SELECT batsman FROM fb ORDER BY n DESC, batsman LIMIT 20),
agg AS (SELECT batsman, phase, sum(batsman_runs) AS runs, count(*) FILTER (WHERE {_FACED}) AS balls
        FROM d JOIN {_PHASES} ON "over" BETWEEN lo AND hi WHERE batsman IN (SELECT batsman FROM top) GROUP BY ALL)
SELECT t.batsman, ph.phase, CAST(coalesce(runs, 0) AS BIGINT), coalesce(balls, 0),
  CASE WHEN coalesce(balls, 0) > 0 THEN 100.0 * runs / balls ELSE 0.0 END
FROM top t CROSS JOIN {_PHASES} LEFT JOIN agg a ON a.batsman = t.batsman AND a.phase = ph.phase""",
    "phase_economy_matrix": f"""
lb AS (SELECT bowler, count(*) FILTER (WHERE {_LEGAL}) AS n FROM d GROUP BY bowler),
top AS (SELECT bowler FROM lb ORDER BY n DESC, bowler LIMIT 20),
agg AS (SELECT bowler, phase, sum({_CONCEDED}) AS runs, count(*) FILTER (WHERE {_LEGAL}) AS balls
        FROM d JOIN {_PHASES} ON "over" BETWEEN lo AND hi WHERE bowler IN (SELECT bowler FROM top) GROUP BY ALL)
SELECT t.bowler, ph.phase, CAST(coalesce(runs, 0) AS BIGINT), coalesce(balls, 0),
  CASE WHEN coalesce(balls, 0) > 0 THEN 6.0 * runs / balls ELSE 0.0 END
FROM top t CROSS JOIN {_PHASES} LEFT JOIN agg a ON a.bowler = t.bowler AND a.phase = ph.phase""",
    "wicket_timing_matrix": f"""
top AS (SELECT bowler FROM d GROUP BY bowler ORDER BY count(*) FILTER (WHERE {_CREDITED_FOLDED}) DESC, bowler LIMIT 20),
w AS (SELECT bowler, "over", count(*) AS c FROM d WHERE {_CREDITED_FOLDED} GROUP BY ALL)
SELECT t.bowler, CAST(o.range AS INTEGER) AS "over", coalesce(c, 0) AS wickets
FROM top t CROSS JOIN range(1, 21) o LEFT JOIN w ON w.bowler = t.bowler AND w."over" = o.range""",
    "wicket_type_shares": f"""
w AS (SELECT bowler, {_CLASS} AS cls FROM d WHERE is_wicket = 1),
top AS (SELECT bowler, count(*) AS n FROM w GROUP BY bowler ORDER BY n DESC, bowler LIMIT 20),
cl AS (SELECT * FROM (VALUES ('bowled'), ('caught'), ('lbw'), ('run out'), ('stumped')) t(c)),
cnt AS (SELECT bowler, cls, count(*) AS k FROM w GROUP BY ALL)
SELECT t.bowler, cl.c AS dismissal_class, 100.0 * coalesce(k, 0) / t.n AS pct
FROM top t CROSS JOIN cl LEFT JOIN cnt ON cnt.bowler = t.bowler AND cnt.cls = cl.c""",
    "matchup_strike_rates": f"""
tb AS (SELECT batsman FROM d GROUP BY batsman ORDER BY sum(batsman_runs) DESC, batsman LIMIT 10),
tw AS (SELECT bowler FROM d GROUP BY bowler ORDER BY count(*) FILTER (WHERE {_CREDITED}) DESC, bowler LIMIT 10),
agg AS (SELECT batsman, bowler, CAST(sum(batsman_runs) AS BIGINT) AS runs, count(*) FILTER (WHERE {_FACED}) AS balls
        FROM d WHERE batsman IN (SELECT batsman FROM tb) AND bowler IN (SELECT bowler FROM tw) GROUP BY ALL)
SELECT batsman, bowler, runs, balls, CASE WHEN balls > 0 THEN 100.0 * runs / balls END FROM agg""",
    "matchup_economy": f"""
tb AS (SELECT batsman FROM d GROUP BY batsman ORDER BY sum(batsman_runs) DESC, batsman LIMIT 15),
tw AS (SELECT bowler FROM d GROUP BY bowler ORDER BY count(*) FILTER (WHERE {_CREDITED_FOLDED}) DESC, bowler LIMIT 15),
agg AS (SELECT batsman, bowler, count(*) FILTER (WHERE {_LEGAL}) AS balls, CAST(sum(batsman_runs) AS BIGINT) AS runs,
        count(*) FILTER (WHERE {_CREDITED_FOLDED} AND player_dismissed = batsman) AS dismissals
        FROM d WHERE batsman IN (SELECT batsman FROM tb) AND bowler IN (SELECT bowler FROM tw) GROUP BY ALL)
SELECT batsman, bowler, balls, runs, dismissals, CASE WHEN balls > 0 THEN 6.0 * runs / balls END FROM agg""",
    "opening_partnerships": """
x AS (SELECT *, ("over" - 1) * 6 + ball AS bi FROM d),
fw AS (SELECT match_id, inning, min(bi) FILTER (WHERE is_wicket = 1) AS f FROM x GROUP BY ALL),
fr AS (SELECT match_id, inning, arg_min({'b1': CASE WHEN batsman <= non_striker THEN batsman ELSE non_striker END,
                                          'b2': CASE WHEN batsman <= non_striker THEN non_striker ELSE batsman END},
                                         (bi, "over", ball, batsman, non_striker)) AS pair FROM x GROUP BY ALL),
st AS (SELECT x.match_id, x.inning, coalesce(sum(total_runs) FILTER (WHERE fw.f IS NULL OR bi <= fw.f), 0) AS stand
       FROM x JOIN fw USING (match_id, inning) GROUP BY ALL),
s AS (SELECT fr.pair.b1 AS batter1, fr.pair.b2 AS batter2, stand FROM fr JOIN st USING (match_id, inning))
SELECT batter1, batter2, count(*) AS innings_together, avg(stand) AS avg_partnership_runs,
  100.0 * count(*) FILTER (WHERE stand >= 50) / count(*) AS fifty_plus_pct FROM s GROUP BY ALL HAVING count(*) >= 10""",
    "after_dot_streaks": f"""
l AS (SELECT batsman, batsman_runs AS r, lag(batsman_runs, 1) OVER w AS p1, lag(batsman_runs, 2) OVER w AS p2,
  lead(batsman_runs, 1) OVER w AS n1, lead(batsman_runs, 2) OVER w AS n2 FROM d WHERE {_LEGAL}
  WINDOW w AS (PARTITION BY match_id, inning, batsman ORDER BY "over", ball, received_at))
SELECT batsman, count(*) AS sequences, avg(r + coalesce(n1, 0) + coalesce(n2, 0)) AS avg_runs_next_3_balls
FROM l WHERE r > 0 AND p1 = 0 AND p2 = 0 GROUP BY batsman HAVING count(*) >= 10""",
    "dot_streak_before_wicket": f"""
l AS (SELECT *, row_number() OVER (PARTITION BY match_id, inning, bowler ORDER BY "over", ball, received_at) AS pos
      FROM d WHERE {_LEGAL}),
s AS (SELECT *, pos - 1 - coalesce(max(CASE WHEN total_runs <> 0 THEN pos END) OVER (PARTITION BY match_id, inning, bowler
      ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS streak FROM l)
SELECT bowler, avg(streak) FILTER (WHERE {_CREDITED_FOLDED}) AS avg_dots_before_wicket,
  count(*) FILTER (WHERE {_CREDITED_FOLDED}) AS wickets, 100.0 * count(*) FILTER (WHERE total_runs = 0) / count(*),
  count(*) AS balls FROM s GROUP BY bowler
HAVING count(*) >= 200 AND count(*) FILTER (WHERE {_CREDITED_FOLDED}) >= 30""",
    "pressure_before_wickets": f"""
l AS (SELECT *, sum(CASE WHEN total_runs <> 0 THEN 1 ELSE 0 END) OVER (PARTITION BY match_id, inning, bowler
      ORDER BY "over", ball, received_at, total_runs ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM d
      WHERE {_LEGAL}),
g AS (SELECT *, CASE WHEN total_runs = 0 THEN count(*) OVER (PARTITION BY match_id, inning, bowler, grp) ELSE 0 END
      AS streak FROM l),
p AS (SELECT *, lag(streak) OVER (PARTITION BY match_id, inning, bowler ORDER BY "over", ball, received_at, total_runs)
      AS prev FROM g)
SELECT bowler, avg(coalesce(prev, 0)) AS avg_dots_before_wicket, count(*) AS wickets FROM p WHERE {_CREDITED}
GROUP BY bowler HAVING count(*) >= 30""",
    "powerplay_distribution": """
pp AS (SELECT match_id, season, batting_team, inning, sum(total_runs) AS runs, max(match_winner) AS w
       FROM d WHERE "over" BETWEEN 1 AND 6 GROUP BY match_id, season, batting_team, inning)
SELECT season, CASE WHEN batting_team = w THEN 'win' ELSE 'loss' END AS outcome, avg(runs), CAST(min(runs) AS BIGINT),
  CAST(max(runs) AS BIGINT), stddev_pop(runs), count(*) FROM pp GROUP BY ALL""",
    "season_overview": """
inn AS (SELECT season, match_id, inning, batting_team, sum(total_runs) AS t, count(*) FILTER (WHERE batsman_runs = 6) AS s
        FROM d GROUP BY ALL),
bs AS (SELECT season, sum(t) AS runs, sum(s) AS sixes, max(t) AS hi FROM inn GROUP BY season),
ms AS (SELECT season, count(DISTINCT match_id) AS matches FROM matches GROUP BY season),
ss AS (SELECT season FROM ms UNION SELECT season FROM bs)
SELECT ss.season, coalesce(matches, 0), CAST(coalesce(runs, 0) AS BIGINT), CAST(coalesce(sixes, 0) AS BIGINT),
  CAST(coalesce(hi, 0) AS BIGINT) FROM ss LEFT JOIN ms ON ms.season = ss.season LEFT JOIN bs ON bs.season = ss.season
WHERE ss.season IS NOT NULL
UNION ALL
SELECT 'All', (SELECT count(DISTINCT match_id) FROM matches), CAST(coalesce((SELECT sum(total_runs) FROM d), 0) AS BIGINT),
  (SELECT count(*) FROM d WHERE batsman_runs = 6), CAST(coalesce((SELECT max(t) FROM inn), 0) AS BIGINT)""",
    "season_team_performance": f"""
{_TEAM_ROWS},
rec AS (SELECT team, season, count(*) AS matches, count(*) FILTER (WHERE team = winner) AS wins FROM tr GROUP BY ALL),
bat AS (SELECT batting_team AS team, season, CASE WHEN count(*) FILTER (WHERE {_LEGAL}) > 0
          THEN 6.0 * sum(total_runs) / count(*) FILTER (WHERE {_LEGAL}) END AS rpo FROM d GROUP BY ALL),
bowl AS (SELECT bowling_team AS team, season, count(*) FILTER (WHERE {_CREDITED}) AS w FROM d GROUP BY ALL),
x AS (SELECT r.team, r.season, matches, wins, 100.0 * wins / matches AS win_pct, rpo, w / matches AS wpm FROM rec r
      LEFT JOIN bat b ON b.team = r.team AND b.season = r.season LEFT JOIN bowl o ON o.team = r.team AND o.season = r.season)
SELECT team, season, matches, wins, win_pct, rpo, wpm, win_pct - lag(win_pct) OVER w, rpo - lag(rpo) OVER w,
  wpm - lag(wpm) OVER w FROM x WINDOW w AS (PARTITION BY team ORDER BY season ASC NULLS FIRST)""",
    "venue_analysis": """
t AS (SELECT match_id, inning, batting_team, sum(total_runs) AS total FROM d GROUP BY ALL),
x AS (SELECT m.venue, f.total AS first_total, wt.total AS winning_total,
        CASE WHEN s.batting_team = m.winner THEN 1 ELSE 0 END AS chase FROM matches m
      LEFT JOIN t f ON f.match_id = m.match_id AND f.inning = 1
      LEFT JOIN t wt ON wt.match_id = m.match_id AND wt.batting_team = m.winner
      LEFT JOIN t s ON s.match_id = m.match_id AND s.inning = 2)
SELECT venue, count(*) AS matches, avg(first_total), avg(winning_total), 100.0 * sum(chase) / count(*)
FROM x GROUP BY venue HAVING count(*) >= 10""",
    "clutch_performance": """
f AS (SELECT match_id, sum(total_runs) AS first FROM d WHERE inning = 1 GROUP BY match_id),
o AS (SELECT match_id, batting_team, "over", sum(total_runs) AS runs FROM d WHERE inning = 2 GROUP BY ALL),
r AS (SELECT o.*, sum(runs) OVER (PARTITION BY match_id, batting_team ORDER BY "over") AS rs, f.first
      FROM o LEFT JOIN f USING (match_id)),
c AS (SELECT match_id, batting_team, sum(runs) / count(DISTINCT "over") AS rpo FROM r
      WHERE "over" >= 16 AND "over" <> 20 AND first IS NOT NULL AND (first + 1 - rs) / (20.0 - "over") > 10 GROUP BY ALL),
wk AS (SELECT match_id, batting_team, sum(is_wicket) AS wl FROM d WHERE inning = 2 AND "over" >= 16 GROUP BY ALL),
x AS (SELECT c.*, wk.wl, CASE WHEN c.batting_team = m.winner THEN 1 ELSE 0 END AS win FROM c
      LEFT JOIN wk USING (match_id, batting_team) LEFT JOIN matches m USING (match_id))
SELECT batting_team, count(DISTINCT match_id), avg(rpo), avg(wl), avg(win) FROM x GROUP BY batting_team""",
    "upsets": f"""
{_TEAM_ROWS},
st AS (SELECT team, season, 100.0 * count(*) FILTER (WHERE team = winner) / count(*) AS pct FROM tr GROUP BY ALL),
x AS (SELECT *, CASE WHEN winner = team1 THEN team2 ELSE team1 END AS loser,
        CASE WHEN lower(toss_decision) = 'bat' THEN toss_winner WHEN lower(toss_decision) = 'field'
             THEN CASE WHEN toss_winner = team1 THEN team2 ELSE team1 END END AS batting_first
      FROM matches WHERE winner <> 'No Result')
SELECT match_id, x.season, team1, team2, winner, sw.pct, sl.pct, venue, toss_winner, toss_decision, batting_first,
  result_margin FROM x JOIN st sw ON sw.team = x.winner AND sw.season = x.season
  JOIN st sl ON sl.team = x.loser AND sl.season = x.season WHERE sw.pct < sl.pct""",
    "best_venue": f"""
{_TEAM_ROWS},
pv AS (SELECT team, venue, count(DISTINCT match_id) AS matches,
       count(DISTINCT match_id) FILTER (WHERE team = winner) AS wins FROM tr GROUP BY ALL
       HAVING count(DISTINCT match_id) >= 5),
r AS (SELECT *, 100.0 * wins / matches AS win_rate,
      row_number() OVER (PARTITION BY team ORDER BY 100.0 * wins / matches DESC, venue) AS rn FROM pv)
SELECT team, venue, matches, wins, win_rate FROM r WHERE rn = 1""",
    "home_away_by_venue": f"""
{_TEAM_ROWS},
hv AS (SELECT team, arg_min(venue, (-n, venue)) AS hv FROM (SELECT team, venue, count(*) AS n FROM tr GROUP BY ALL)
       GROUP BY team),
x AS (SELECT tr.team, tr.winner, CASE WHEN coalesce(neutral_venue, 0) = 1 THEN 'neutral' WHEN venue = hv.hv THEN 'home'
        ELSE 'away' END AS loc FROM tr JOIN hv USING (team))
SELECT team, loc, count(*) AS matches, count(*) FILTER (WHERE team = winner) AS wins,
  100.0 * count(*) FILTER (WHERE team = winner) / count(*) FROM x GROUP BY ALL""",
    "titles_matrix": f"""
{_CHAMPIONS},
ss AS (SELECT DISTINCT season FROM ch), tt AS (SELECT DISTINCT champion AS team FROM ch),
cnt AS (SELECT season, champion AS team, count(*) AS k FROM ch GROUP BY ALL)
SELECT ss.season, tt.team, coalesce(k, 0) FROM ss CROSS JOIN tt
LEFT JOIN cnt ON cnt.season = ss.season AND cnt.team = tt.team""",
    "toss_trend_inflection": """
t AS (SELECT season, 100.0 * count(*) FILTER (WHERE lower(toss_decision) = 'field') / count(*) AS pct FROM matches
      WHERE season IS NOT NULL GROUP BY season),
c AS (SELECT season, pct, pct - lag(pct) OVER (ORDER BY season) AS change FROM t),
b AS (SELECT season FROM c WHERE change IS NOT NULL ORDER BY change DESC, season LIMIT 1)
SELECT season, pct, change, season IN (SELECT season FROM b) FROM c""",
    "rivalry_first_innings": f"""
{_RIVALS},
t AS (SELECT match_id, batting_team, sum(total_runs) AS total FROM d WHERE inning = 1 GROUP BY ALL)
SELECT team_low, team_high, t.batting_team, avg(total) FROM r JOIN t USING (match_id) GROUP BY ALL""",
    "rivalry_toss_impact": f"""
{_RIVALS}
SELECT team_low, team_high, toss_winner, 100.0 * count(*) FILTER (WHERE winner = toss_winner) / count(*) FROM r
GROUP BY ALL""",
    "rivalry_timeline": _TIMELINE + "\nSELECT * FROM tl",
    "rivalry_streak": _TIMELINE + """,
lw AS (SELECT team_low, team_high, max(meeting) AS n, arg_max(winner, meeting) AS team FROM tl GROUP BY ALL)
SELECT lw.team_low, lw.team_high, lw.team,
  CAST(n - coalesce(max(meeting) FILTER (WHERE tl.winner IS DISTINCT FROM lw.team), 0) AS INTEGER)
FROM lw JOIN tl USING (team_low, team_high) GROUP BY lw.team_low, lw.team_high, lw.team, n""",
    "win_features": f"""
{_VENUE_AVG},
pp AS (SELECT match_id, inning, batting_team, CAST(sum(total_runs) AS BIGINT) AS ps, CAST(sum(is_wicket) AS BIGINT) AS pw,
       max(venue) AS venue, max(toss_winner) AS tw, max(match_winner) AS mw FROM d WHERE "over" BETWEEN 1 AND 6
       GROUP BY match_id, inning, batting_team)
SELECT match_id, inning, batting_team, ps, pw, CAST(batting_team = coalesce(tw, '') AS INTEGER),
  CAST(inning = 1 AS INTEGER), va.venue_avg_score, CAST(batting_team = mw AS INTEGER)
FROM pp JOIN va USING (venue) WHERE va.venue_avg_score IS NOT NULL""",
    "score_features": f"""
{_VENUE_AVG},
s AS (SELECT match_id, inning, batting_team, max(venue) AS venue,
      CAST(coalesce(sum(total_runs) FILTER (WHERE "over" <= 10), 0) AS BIGINT) AS r10,
      CAST(coalesce(sum(is_wicket) FILTER (WHERE "over" <= 10), 0) AS BIGINT) AS w10,
      CAST(sum(total_runs) AS BIGINT) AS final_score FROM d GROUP BY match_id, inning, batting_team
      HAVING count(*) FILTER (WHERE "over" <= 10) > 0)
SELECT match_id, inning, batting_team, s.venue, r10, w10, va.venue_avg_score, final_score
FROM s JOIN va USING (venue) WHERE va.venue_avg_score IS NOT NULL""",
}

_QUERIES_MORE["batter_style_features"] = f"""
inn AS (SELECT batsman, match_id, inning, sum(batsman_runs) AS runs, count(*) FILTER (WHERE {_LEGAL}) AS legal,
  count(*) FILTER (WHERE {_LEGAL} AND batsman_runs = 0) AS dots,
  sum(CASE WHEN batsman_runs IN (4, 6) THEN batsman_runs ELSE 0 END) AS b FROM d GROUP BY ALL),
agg AS (SELECT batsman, count(*) AS innings, avg(runs) AS avg_runs, sum(runs) AS runs, sum(legal) AS legal,
  sum(dots) AS dots, sum(b) AS b FROM inn GROUP BY batsman HAVING count(*) >= 50)
SELECT batsman, innings, coalesce(avg_runs, 0.0), CASE WHEN legal > 0 THEN 100.0 * runs / legal ELSE 0.0 END,
  CASE WHEN legal > 0 THEN 100.0 * dots / legal ELSE 0.0 END, CASE WHEN runs <> 0 THEN 100.0 * b / runs ELSE 0.0 END
FROM agg"""

_MATCH_COLS = ("match_id", "season", "date", "city", "venue", "team1", "team2", "toss_winner", "toss_decision",
               "winner", "result", "result_margin", "player_of_match", "umpire1", "umpire2", "neutral_venue",
               "match_type", "super_over")
_BALL_COLS = ("match_id", "inning", "over", "ball", "batting_team", "bowling_team", "batsman", "non_striker", "bowler",
              "batsman_runs", "extra_runs", "total_runs", "wide_runs", "noball_runs", "bye_runs", "legbye_runs",
              "penalty_runs", "extra_type", "is_wicket", "player_dismissed", "dismissal_kind", "fielder", "batsman_hand",
              "received_at", "season", "venue", "match_winner", "team1", "team2", "toss_winner", "toss_decision")


def _nulls(table: str, cols) -> str:
    parts = " UNION ALL ".join(f"SELECT '{c}' AS col, count(*) FILTER (WHERE \"{c}\" IS NULL) AS n FROM {table}"
                               for c in cols)
    return parts


_QUERIES_MORE["data_quality_report"] = f"""
mn AS ({_nulls('matches', _MATCH_COLS)}),
dn AS ({_nulls('d', _BALL_COLS)}),
mt AS (SELECT col, n FROM mn ORDER BY n DESC, col LIMIT 10),
dt AS (SELECT col, n FROM dn ORDER BY n DESC, col LIMIT 10)
SELECT 'matches', 'rows', CAST(count(*) AS VARCHAR) FROM matches
UNION ALL SELECT 'matches', 'columns', '{len(_MATCH_COLS)}'
UNION ALL SELECT 'matches', 'min_date', strftime(min(date), '%Y-%m-%d') FROM matches
UNION ALL SELECT 'matches', 'max_date', strftime(max(date), '%Y-%m-%d') FROM matches
UNION ALL SELECT 'matches', 'teams', CAST(count(DISTINCT t) AS VARCHAR) FROM (
  SELECT team1 AS t FROM matches UNION ALL SELECT team2 FROM matches UNION ALL SELECT toss_winner FROM matches
  UNION ALL SELECT winner FROM matches)
UNION ALL SELECT 'deliveries', 'rows', CAST(count(*) AS VARCHAR) FROM d
UNION ALL SELECT 'deliveries', 'columns', '{len(_BALL_COLS)}'
UNION ALL SELECT 'deliveries', 'players', CAST(count(DISTINCT p) AS VARCHAR) FROM (
  SELECT batsman AS p FROM d UNION ALL SELECT non_striker FROM d UNION ALL SELECT bowler FROM d
  UNION ALL SELECT player_dismissed FROM d UNION ALL SELECT fielder FROM d)
UNION ALL SELECT 'matches', 'nulls:' || col, CAST(n AS VARCHAR) FROM mt
UNION ALL SELECT 'deliveries', 'nulls:' || col, CAST(n AS VARCHAR) FROM dt"""


# The latest version of each delivery, cleaned.
_LATEST = _MERGED + f""",
v AS (SELECT match_id, coalesce(inning, 0) AS inning, {_team('t', 'batting_team')} AS batting_team,
        coalesce(total_runs, 0) AS total_runs, coalesce(wide_runs, 0) AS wide_runs, coalesce(noball_runs, 0) AS noball_runs,
        is_wicket, dismissal_kind, {_player('fielder')} AS fielder, {_player('bowler')} AS bowler
      FROM mg LEFT JOIN alias_map t ON t.k = lower({_sq('batting_team')}))"""

# The same tables with one row per delivery: its latest version.
_LATEST_TABLES_CTE = f"{_MERGED},\n" + CLEAN_TABLES_CTE.replace("FROM ball_by_ball b", "FROM mg b")

_QUERIES_SELECTION = {
    "player_run_impact": f"""
s AS (SELECT inning, batsman, bowler, total_runs, sum(total_runs) OVER later AS ahead,
        coalesce(count(*) FILTER (WHERE {_LEGAL}) OVER earlier, 0) AS b, coalesce(sum(is_wicket) OVER earlier, 0) AS k,
        match_id, "over", ball, received_at
      FROM deliveries WHERE inning IN (1, 2)
      WINDOW earlier AS (PARTITION BY match_id, inning ORDER BY "over", ball, received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             later AS (PARTITION BY match_id, inning ORDER BY "over", ball, received_at ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
e AS (SELECT *, avg(ahead) OVER (PARTITION BY inning, b, k) AS expected FROM s),
g AS (SELECT batsman, bowler, total_runs - expected + coalesce(lead(expected) OVER (
        PARTITION BY match_id, inning ORDER BY "over", ball, received_at), 0) AS gain FROM e),
p AS (SELECT batsman AS player, 1 AS bat, 0 AS bowl, gain AS x, 0 AS y FROM g UNION ALL SELECT bowler, 0, 1, 0, -gain FROM g)
SELECT player, sum(bat), sum(bowl), sum(x), sum(y) FROM p WHERE player IS NOT NULL GROUP BY player""",
    "fixture_matchups": f"""
f AS (SELECT fixture_id, {_team('a1', 'u.team_a')} AS a, {_team('a2', 'u.team_b')} AS b FROM upcoming_fixtures u
      LEFT JOIN alias_map a1 ON a1.k = lower({_sq('u.team_a')}) LEFT JOIN alias_map a2 ON a2.k = lower({_sq('u.team_b')})),
r AS (SELECT match_id, date, unnest([team1, team2]) AS team FROM matches),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY team ORDER BY date DESC NULLS FIRST, match_id DESC) <= 5),
q AS (SELECT team, batsman AS player FROM deliveries w JOIN l ON l.match_id = w.match_id AND team = batting_team
      UNION SELECT team, non_striker FROM deliveries w JOIN l ON l.match_id = w.match_id AND team = batting_team
      UNION SELECT team, bowler FROM deliveries w JOIN l ON l.match_id = w.match_id AND team = bowling_team),
h AS (SELECT batsman, bowler, count(*) FILTER (WHERE {_FACED}) AS balls, sum(batsman_runs) AS runs,
        count(*) FILTER (WHERE {_CREDITED_FOLDED} AND player_dismissed = batsman) AS outs FROM deliveries GROUP BY batsman, bowler),
i AS (SELECT fixture_id, a, b FROM f WHERE a <> b UNION ALL SELECT fixture_id, b, a FROM f WHERE a <> b)
SELECT fixture_id, a, batsman, bowler, balls, runs, outs, 100.0 * runs / nullif(balls, 0)
FROM i JOIN q x ON x.team = a JOIN q y ON y.team = b JOIN h ON batsman = x.player AND bowler = y.player""",
}

_QUERIES_RESULTS = {
    "fielding_summary": f"""{_LATEST},
c AS (SELECT match_id, lower(trim(dismissal_kind)) AS kind,
        CASE WHEN lower(trim(dismissal_kind)) = 'caught and bowled' THEN bowler ELSE fielder END AS who
      FROM v WHERE is_wicket = 1)
SELECT who, count(DISTINCT match_id), count(*) FILTER (WHERE kind IN ('caught', 'caught and bowled')),
  count(*) FILTER (WHERE kind = 'stumped'), count(*) FILTER (WHERE kind = 'run out'), count(*)
FROM c WHERE who IS NOT NULL AND kind IN ('caught', 'caught and bowled', 'stumped', 'run out') GROUP BY who""",
    "season_points_table": f"""{_LATEST},
l AS (SELECT * FROM matches WHERE season IS NOT NULL AND team1 <> team2
      AND (match_type IS NULL OR lower(trim(match_type)) = 'league')),
r AS (SELECT season, match_id, winner, team1 AS team, team2 AS other FROM l
      UNION ALL SELECT season, match_id, winner, team2, team1 FROM l),
i AS (SELECT match_id, inning, batting_team, sum(total_runs) AS runs,
        CASE WHEN count(*) FILTER (WHERE is_wicket = 1) >= 10 THEN 20.0 ELSE count(*) FILTER (WHERE {_LEGAL}) / 6.0 END AS overs
      FROM v WHERE inning IN (1, 2) GROUP BY ALL),
scored AS (SELECT season, team, sum(runs) AS runs, sum(overs) AS overs
           FROM r JOIN i ON i.match_id = r.match_id AND batting_team = team WHERE winner <> 'No Result' GROUP BY ALL),
conceded AS (SELECT season, team, sum(runs) AS runs, sum(overs) AS overs
             FROM r JOIN i ON i.match_id = r.match_id AND batting_team = other WHERE winner <> 'No Result' GROUP BY ALL),
t AS (SELECT season, team, count(*) AS n, count(*) FILTER (WHERE winner = team) AS won,
        count(*) FILTER (WHERE winner = 'No Result') AS none FROM r GROUP BY ALL),
u AS (SELECT season, team, n, won, n - won - none AS lost, none, 2 * won + none AS points,
        s.runs / nullif(s.overs, 0) - c.runs / nullif(c.overs, 0) AS nrr
      FROM t LEFT JOIN scored s USING (season, team) LEFT JOIN conceded c USING (season, team))
SELECT *, row_number() OVER (PARTITION BY season ORDER BY points DESC, round(nrr, 9) DESC NULLS LAST, team) FROM u""",
    "reconcile_match_results": f"""{_LATEST},
b AS (SELECT match_id, sum(total_runs) FILTER (WHERE inning = 1) AS f, sum(total_runs) FILTER (WHERE inning = 2) AS s,
        CASE WHEN count(*) FILTER (WHERE inning = 2) > 0 THEN count(*) FILTER (
          WHERE inning = 2 AND is_wicket = 1 AND lower(dismissal_kind) IS DISTINCT FROM 'retired hurt') END AS w,
        list(batting_team) FILTER (WHERE inning = 1) AS t1, list(batting_team) FILTER (WHERE inning = 2) AS t2
      FROM v GROUP BY match_id),
x AS (SELECT coalesce(m.match_id, b.match_id) AS id, m.match_id IS NULL AS lone, lower(trim(result)) AS result,
        result_margin AS margin, winner, b.* EXCLUDE (match_id) FROM matches m FULL JOIN b ON m.match_id = b.match_id)
SELECT id, f, s, w, CASE WHEN lone THEN 'no sheet' WHEN result = 'no result' THEN 'no result'
  WHEN f IS NULL OR s IS NULL THEN 'no balls'
  WHEN result = 'runs' AND f > s AND margin = f - s AND list_contains(t1, winner) THEN 'agrees'
  WHEN result = 'wickets' AND s > f AND margin = 10 - w AND list_contains(t2, winner) THEN 'agrees'
  WHEN result = 'tie' AND f = s THEN 'agrees' ELSE 'disagrees' END FROM x""",
    "fixture_preview": f"""
f AS (SELECT fixture_id, u.venue, {_team('a1', 'u.team_a')} AS a, {_team('a2', 'u.team_b')} AS b FROM upcoming_fixtures u
      LEFT JOIN alias_map a1 ON a1.k = lower({_sq('u.team_a')}) LEFT JOIN alias_map a2 ON a2.k = lower({_sq('u.team_b')})),
r AS (SELECT match_id, date, winner, unnest([team1, team2]) AS team FROM matches),
form AS (SELECT team, 100.0 * count(*) FILTER (WHERE winner = team) / count(*) AS pct FROM (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY team ORDER BY date DESC NULLS FIRST, match_id DESC) <= 5) GROUP BY team),
firsts AS (SELECT match_id, sum(total_runs) AS runs FROM deliveries WHERE inning = 1 GROUP BY match_id),
g AS (SELECT venue, count(*) AS n, avg(runs) AS mean FROM matches LEFT JOIN firsts USING (match_id) GROUP BY venue),
met AS (SELECT fixture_id, count(*) AS n, count(*) FILTER (WHERE winner = a) AS wa, count(*) FILTER (WHERE winner = b) AS wb
        FROM f JOIN matches ON (team1 = a AND team2 = b) OR (team1 = b AND team2 = a) GROUP BY fixture_id)
SELECT f.fixture_id, a, b, coalesce(met.n, 0), coalesce(wa, 0), coalesce(wb, 0), fa.pct, fb.pct, coalesce(g.n, 0), g.mean
FROM f LEFT JOIN met USING (fixture_id) LEFT JOIN form fa ON fa.team = a LEFT JOIN form fb ON fb.team = b
LEFT JOIN g ON g.venue = f.venue""",
    "team_head_to_head_matrix": """
s AS (SELECT DISTINCT unnest([team1, team2]) AS side FROM matches),
n AS (SELECT side FROM s WHERE side IS NOT NULL)
SELECT a.side, b.side, nullif(count(match_id), 0),
  CASE WHEN count(match_id) > 0 THEN 100.0 * count(*) FILTER (WHERE winner = a.side) / count(match_id) END
FROM n a CROSS JOIN n b LEFT JOIN matches ON a.side <> b.side
  AND ((team1 = a.side AND team2 = b.side) OR (team1 = b.side AND team2 = a.side)) GROUP BY a.side, b.side""",
    "matchup_strike_rate_grid": f"""
tb AS (SELECT batsman FROM d GROUP BY batsman ORDER BY sum(batsman_runs) DESC, batsman LIMIT 10),
tw AS (SELECT bowler FROM d GROUP BY bowler ORDER BY count(*) FILTER (WHERE {_CREDITED}) DESC, bowler LIMIT 10)
SELECT tb.batsman, tw.bowler, 100.0 * sum(batsman_runs) / nullif(count(*) FILTER (WHERE {_FACED}), 0)
FROM tb CROSS JOIN tw LEFT JOIN d ON d.batsman = tb.batsman AND d.bowler = tw.bowler GROUP BY ALL""",
    "death_bowling_chart": f"""
b AS (SELECT bowler, count(*) FILTER (WHERE {_LEGAL}) AS balls, sum({_CONCEDED}) AS runs,
        count(*) FILTER (WHERE is_wicket = 1) AS w, count(*) FILTER (WHERE total_runs = 0) AS dots
      FROM d WHERE "over" BETWEEN 16 AND 20 GROUP BY bowler HAVING balls >= 120)
SELECT bowler, balls / 6.0, 6.0 * runs / balls, w, 100.0 * dots / balls,
  row_number() OVER (ORDER BY 6.0 * runs / balls, w DESC, bowler) <= 10 FROM b""",
    "live_bowling_figures": f"""{_MERGED},
b AS (SELECT match_id, inning, "over", {_player('bowler')} AS bowler,
        coalesce(wide_runs, 0) AS w, coalesce(noball_runs, 0) AS n, is_wicket = 1 AND coalesce(lower(dismissal_kind), '')
          NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field') AS out,
        coalesce(total_runs, 0) - coalesce(bye_runs, 0) - coalesce(legbye_runs, 0) - coalesce(penalty_runs, 0) AS runs FROM mg),
m AS (SELECT match_id, inning, bowler FROM b WHERE "over" IS NOT NULL GROUP BY match_id, inning, bowler, "over"
      HAVING count(*) FILTER (WHERE w = 0 AND n = 0) >= 6 AND sum(runs) = 0),
c AS (SELECT match_id, inning, bowler, count(*) AS maidens FROM m GROUP BY ALL)
SELECT match_id, inning, bowler, count(*) FILTER (WHERE w = 0 AND n = 0), sum(runs), count(*) FILTER (WHERE out),
  coalesce(any_value(maidens), 0), count(*) FILTER (WHERE w > 0), count(*) FILTER (WHERE n > 0)
FROM b LEFT JOIN c USING (match_id, inning, bowler) GROUP BY match_id, inning, bowler""",
    "key_insights": f"""
firsts AS (SELECT match_id, sum(total_runs) AS runs FROM d WHERE inning = 1 GROUP BY match_id),
grounds AS (SELECT venue, avg(runs) AS mean FROM matches JOIN firsts USING (match_id) GROUP BY venue),
pp AS (SELECT sum(total_runs) AS runs, batting_team = max(match_winner) AS won FROM d
       WHERE "over" BETWEEN 1 AND 6 GROUP BY match_id, season, batting_team, inning),
chased AS (SELECT DISTINCT match_id, "over", max(batting_team) OVER (PARTITION BY match_id) AS side,
             sum(total_runs) OVER (PARTITION BY match_id ORDER BY "over") AS runs FROM d WHERE inning = 2),
rates AS (SELECT side = winner AS won, (f.runs + 1 - c.runs) / nullif(20.0 - "over", 0) AS rate
          FROM chased c JOIN firsts f USING (match_id) JOIN matches USING (match_id)),
death AS (SELECT 6.0 * sum({_CONCEDED}) / count(*) FILTER (WHERE {_LEGAL}) < 9.29 AS tight, bowling_team = max(match_winner) AS won
          FROM d WHERE "over" BETWEEN 16 AND 20 GROUP BY match_id, bowling_team HAVING count(*) FILTER (WHERE {_LEGAL}) > 0),
inn AS (SELECT batsman, sum(batsman_runs) AS runs FROM d GROUP BY batsman, match_id, inning),
careers AS (SELECT batsman, count(DISTINCT season) > 5 AS long FROM d GROUP BY batsman),
spread AS (SELECT long, var_pop(runs) AS v FROM inn JOIN careers USING (batsman) GROUP BY long, batsman),
record AS (SELECT season, side, 100.0 * count(*) FILTER (WHERE winner = side) / count(*) AS pct
           FROM (SELECT season, winner, unnest([team1, team2]) AS side FROM matches) GROUP BY season, side),
upset AS (SELECT winner, match_id, b.pct - a.pct AS gap FROM matches m JOIN record a ON a.season = m.season AND a.side = winner
          JOIN record b ON b.season = m.season AND b.side = CASE WHEN winner = team1 THEN team2 ELSE team1 END WHERE b.pct > a.pct)
SELECT 'field_first', NULL, 100.0 * count(*) FILTER (WHERE lower(toss_decision) = 'field') / count(*)
  FROM matches WHERE left(season, 4) > '2016'
UNION ALL SELECT 'powerplay_gap', NULL, avg(runs) FILTER (WHERE won) - avg(runs) FILTER (WHERE won IS NOT TRUE) FROM pp
UNION ALL SELECT 'chase_above_14', NULL, 100.0 * count(*) FILTER (WHERE won) / count(*) FROM rates WHERE coalesce(rate, 14) >= 14
UNION ALL (SELECT 'top_venue', venue, mean FROM grounds ORDER BY mean DESC, venue LIMIT 1)
UNION ALL SELECT 'death_economy_gap', NULL,
  100 * (avg(won::INT) FILTER (WHERE tight) - avg(won::INT) FILTER (WHERE NOT tight)) FROM death
UNION ALL SELECT 'tenure_variance', NULL, 100 * (avg(v) FILTER (WHERE long) / avg(v) FILTER (WHERE NOT long) - 1) FROM spread
UNION ALL (SELECT 'biggest_upset', winner, gap FROM upset ORDER BY gap DESC, match_id LIMIT 1)""",
    "load_changed_seasons": """
k AS (SELECT match_id, inning, "over", ball, min(received_at) < c AS old, max(received_at) >= c AS new
      FROM ball_by_ball CROSS JOIN (SELECT max(received_at) - INTERVAL 30 DAY AS c FROM ball_by_ball)
      GROUP BY match_id, inning, "over", ball, c)
SELECT season, count(*), count(*) FILTER (WHERE NOT old), count(*) FILTER (WHERE old AND new), bool_or(new)
FROM k LEFT JOIN matches USING (match_id) GROUP BY season""",
}


def reference_queries() -> dict[str, str]:
    """Report name to DuckDB SQL over the raw tables."""
    merged = {**_QUERIES, **_QUERIES_MORE, **_QUERIES_RESULTS}
    found = {name: _with(body) if name != "clean_matches" else _with("x AS (SELECT 1)\n" + body)
             for name, body in merged.items()}
    return found | {name: f"WITH {_LATEST_TABLES_CTE},{body}" for name, body in _QUERIES_SELECTION.items()}
