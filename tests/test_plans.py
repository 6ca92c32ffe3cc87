"""Plan-shape checks: reshapes scan their input once, row-level work stays in
the JVM, and filters reach the Parquet scan."""

import contextlib
import io

from tessera.plans import appointments, experiment, games, messages, playlist, service_requests, soccer, survey

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scans(plan: str) -> int:
    return sum(1 for line in plan.splitlines() if line.strip().startswith("(") and "Scan parquet" in line)


def test_unpivots_scan_once(spark, sf0001):
    for df in (games.team_appearance(spark, sf0001), games.person_appearances(games.read_input(spark, sf0001, "game_log")),
               appointments.no_show_report(spark, sf0001)):
        assert scans(plan_of(df)) == 1


def test_no_python_in_row_paths(spark, sf0001):
    frames = [
        soccer.league_standings(spark, sf0001), soccer.points_goals_ols(spark, sf0001),
        appointments.appointment_features(spark, sf0001), appointments.appointment_describe(spark, sf0001),
        experiment.conversion_ztest(spark, sf0001), experiment.conversion_logit(spark, sf0001),
        survey.market_report(spark, sf0001), survey.spend_box_stats(spark, sf0001),
        messages.corpus_term_frequencies(spark, sf0001), messages.message_tokens(spark, sf0001),
        playlist.build_playlist(spark, sf0001), games.appearance_orphans(spark, sf0001),
        service_requests.service_latest_versions(spark, sf0001),
    ]
    for df in frames:
        plan = plan_of(df)
        assert not any(op in plan for op in PYTHON_OPERATORS), plan


def test_filters_and_projection_reach_the_scan(spark, sf0001):
    plan = plan_of(service_requests.service_extract_window(spark, sf0001))
    assert "PushedFilters: [IsNotNull(closed_date), GreaterThanOrEqual(closed_date" in plan
    plan = plan_of(experiment.experiment_clean_exposures(spark, sf0001))
    assert "PushedFilters: [Or(And(EqualTo(group,control)" in plan
    plan = plan_of(messages.message_tokens(spark, sf0001))
    assert "ReadSchema: struct<message_id:bigint,handle_id:bigint,text:string>" in plan


def test_dimension_lookups_are_broadcast(spark, sf0001):
    plan = plan_of(service_requests.service_full_load(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
