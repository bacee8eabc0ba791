import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows
from vaultline.plans import ingest

CASES = [
    (ingest.preview_landing_files, ingest.PREVIEW_LANDING_FILES_SQL),
    (ingest.landing_file_inventory, ingest.LANDING_FILE_INVENTORY_SQL),
    (ingest.stage_users, ingest.STAGE_USERS_SQL),
    (ingest.stage_groups, ingest.STAGE_GROUPS_SQL),
    (ingest.stage_dialogs, ingest.STAGE_DIALOGS_SQL),
    (ingest.stage_group_log, ingest.STAGE_GROUP_LOG_SQL),
    (ingest.capture_rejects, ingest.CAPTURE_REJECTS_SQL),
    (ingest.reject_summary, ingest.REJECT_SUMMARY_SQL),
    (ingest.load_reconciliation, ingest.LOAD_RECONCILIATION_SQL),
    (ingest.load_social_staging, ingest.LOAD_SOCIAL_STAGING_SQL),
    (ingest.load_group_log_staging, ingest.LOAD_GROUP_LOG_STAGING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)
