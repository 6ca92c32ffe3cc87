import pytest

from tessera.plans import experiment, service_requests, team_seasons as ts
from tessera.sources.schemas import GAME_LOG
from tests.compare import assert_same

JOBS = [
    (ts.game_log_season_stats, ts.GAME_LOG_SEASON_STATS_SQL),
    (ts.game_log_records, ts.GAME_LOG_RECORDS_SQL),
    (ts.game_log_innings, ts.GAME_LOG_INNINGS_SQL),
    (ts.game_log_debuts, ts.GAME_LOG_DEBUTS_SQL),
    (experiment.experiment_daily_test, experiment.EXPERIMENT_DAILY_TEST_SQL),
    (service_requests.service_fact_by_month, service_requests.SERVICE_FACT_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_match_sql(spark, sf001, odd_dir, job, sql):
    for folder in (sf001, odd_dir):
        assert_same(job(spark, folder), sql, folder)


def test_line_scores(spark):
    def game(number, visitor, home):
        row = {f.name: None for f in GAME_LOG.fields}
        row.update(date=19000401, number_of_game=number, h_name="ABC", v_line_score=visitor, h_line_score=home)
        return tuple(row[f.name] for f in GAME_LOG.fields)

    log = spark.createDataFrame([game(0, "01(10)x", "1 2"), game(1, "", None), game(2, "()", "3(4"), game(3, "7\n", "5")], GAME_LOG)
    found = sorted((r.game_id[-1], r.home, r.inning, r.runs) for r in ts.innings(log).collect())
    assert found == [("0", False, 1, 0), ("0", False, 2, 1), ("0", False, 3, 10), ("0", False, 4, None), ("3", True, 1, 5)]
