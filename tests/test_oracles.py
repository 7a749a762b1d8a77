"""Each query against its DuckDB statement over the same tables (sf0.01 and the odd tables)."""

import os

import pytest

from propsift.plans import adverts, clean, crawl, ingest, market, modeling
from propsift.plans import cards as card_jobs
from propsift.streaming import rates
from tests.oracle import compare, duck

CASES = {
    "city_median_rate": (market.city_median_rate_job, market.CITY_MEDIAN_RATE_SQL),
    "sector_median_rate": (market.sector_median_rate_job, market.SECTOR_MEDIAN_RATE_SQL),
    "feature_fill": (market.feature_fill_job, market.FEATURE_FILL_SQL),
    "crawl_manifest": (crawl.crawl_manifest_job, crawl.CRAWL_MANIFEST_SQL),
    "pending_pages": (crawl.pending_pages_job, crawl.PENDING_PAGES_SQL),
    "crawl_progress": (crawl.crawl_progress_job, crawl.CRAWL_PROGRESS_SQL),
    "landed_pages_scan": (crawl.landed_pages_scan_job, crawl.LANDED_PAGES_SCAN_SQL),
    "label_encode": (modeling.label_encode_job, modeling.LABEL_ENCODE_SQL),
    "log_target": (modeling.log_target_job, modeling.LOG_TARGET_SQL),
    "area_per_room": (modeling.area_per_room_job, modeling.AREA_PER_ROOM_SQL),
    "luxury_score": (modeling.luxury_score_job, modeling.LUXURY_SCORE_SQL),
    "target_encode": (modeling.target_encode_job, modeling.TARGET_ENCODE_SQL),
    "metric_r2": (modeling.metric_r2_job, modeling.METRIC_R2_SQL),
    "metric_mae": (modeling.metric_mae_job, modeling.METRIC_MAE_SQL),
    "metric_mape": (modeling.metric_mape_job, modeling.METRIC_MAPE_SQL),
    "actual_vs_predicted": (modeling.actual_vs_predicted_job, modeling.ACTUAL_VS_PREDICTED_SQL),
}

for _mod in (adverts, card_jobs, clean, ingest, market, crawl, modeling, rates):
    for _name in dir(_mod):
        if _name.endswith("_SQL") and _name != "CLOSED_FORM_SQL":
            _key = _name[:-4].lower()
            _job = getattr(_mod, f"{_key}_job", None)
            if _job is not None and _key not in CASES:
                CASES[_key] = (_job, getattr(_mod, _name))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    d = os.path.join(data_dir, request.param)
    return d, duck(d)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables, name):
    job, sql = CASES[name]
    d, con = tables
    compare(job(spark, d), con, sql)
