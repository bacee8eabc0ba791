import datetime as dt
import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows
from vaultline.operators import participation
from vaultline.plans import participation_reports as pr
from vaultline.specs import STAGING


@pytest.mark.parametrize("job,sql", [(pr.messages_by_membership_state, pr.MESSAGES_BY_MEMBERSHIP_STATE_SQL),
                                     (pr.writer_retention_by_join_month, pr.WRITER_RETENTION_BY_JOIN_MONTH_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_states_of_a_user_with_many_spells(spark):
    """Made-up log: user 7 is a member on every even day of 300; user 8 joins last, user 9 never."""
    start = dt.datetime(2024, 1, 1)
    log = [(1, 7, None, "leave" if i % 2 else "add", start + dt.timedelta(days=i)) for i in range(300)]
    log.append((1, 8, None, "add", start + dt.timedelta(days=400)))
    said = [(100 * user + i, start + dt.timedelta(days=i - 1), user, None, "x", 1) for user in (7, 8, 9) for i in range(90)]
    rows = participation.with_membership_state(
        participation.messages_in_groups(spark.createDataFrame(said, STAGING["dialogs"].ddl)),
        spark.createDataFrame(log, STAGING["group_log"].ddl)).collect()
    assert len(rows) == 270
    for r in rows:
        day = (r.at - start).days
        expected = {8: "later", 9: "outsider"}.get(r.user_id) or ("later" if day < 0 else "former" if day % 2 else "member")
        assert r.state == expected
