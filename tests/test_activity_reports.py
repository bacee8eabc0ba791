import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows
from vaultline.plans import activity_reports as ar

CASES = [
    (ar.top_senders_per_group, ar.TOP_SENDERS_PER_GROUP_SQL),
    (ar.admin_participation, ar.ADMIN_PARTICIPATION_SQL),
    (ar.current_group_members, ar.CURRENT_GROUP_MEMBERS_SQL),
    (ar.membership_spells, ar.MEMBERSHIP_SPELLS_SQL),
    (ar.daily_membership_changes, ar.DAILY_MEMBERSHIP_CHANGES_SQL),
    (ar.early_leavers, ar.EARLY_LEAVERS_SQL),
    (ar.inviter_leaderboard, ar.INVITER_LEADERBOARD_SQL),
    (ar.direct_message_pairs, ar.DIRECT_MESSAGE_PAIRS_SQL),
    (ar.group_message_daily_counts, ar.GROUP_MESSAGE_DAILY_COUNTS_SQL),
    (ar.dialog_sessions, ar.DIALOG_SESSIONS_SQL),
    (ar.late_message_report, ar.LATE_MESSAGE_REPORT_SQL),
    (ar.age_band_engagement, ar.AGE_BAND_ENGAGEMENT_SQL),
    (ar.user_engagement_summary, ar.USER_ENGAGEMENT_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_spells_across_days_and_ties(spark):
    import datetime as dt

    from vaultline.operators.activity import membership_spells
    d = dt.datetime
    # Events made up for the test: repeated joins, a stray leave, a join and leave at the same
    # time, a spell spanning several days and one still open.
    log = [(1, 7, None, "leave", d(2024, 1, 1, 9)), (1, 7, None, "add", d(2024, 1, 1, 10)),
           (1, 7, None, "add", d(2024, 1, 2, 10)), (1, 7, None, "leave", d(2024, 1, 5, 8)),
           (1, 7, None, "create", d(2024, 1, 6, 12)), (1, 7, None, "leave", d(2024, 1, 6, 12)),
           (1, 7, None, "add", d(2024, 1, 9, 1)), (1, 7, None, "ADD", d(2024, 1, 10, 1)),
           (2, 7, None, "add", None), (2, 8, None, "add", d(2024, 2, 1))]
    df = spark.createDataFrame(log, "group_id BIGINT, user_id BIGINT, user_id_from BIGINT, event STRING, "
                                    "datetime TIMESTAMP_NTZ")
    got = sorted(tuple(r) for r in membership_spells(df).collect())
    assert got == [(1, 7, d(2024, 1, 1, 10), d(2024, 1, 5, 8)), (1, 7, d(2024, 1, 6, 12), d(2024, 1, 6, 12)),
                   (1, 7, d(2024, 1, 9, 1), None), (2, 8, d(2024, 2, 1), None)]


def test_late_messages_with_sparse_ids_and_recursive_blocks(spark):
    import os

    from tests.oracle import assert_same_rows
    from vaultline.operators.activity import late_messages
    from vaultline.sources.extracts import read_extract
    data_dir = os.path.join(data_root(), "odd")
    dialogs = read_extract(spark, data_dir, "dialogs")
    # Tiny blocks and a tiny summary limit force two levels of block summaries.
    df = late_messages(dialogs, 10, block_bits=3)
    assert_same_rows(df, ar.LATE_MESSAGE_REPORT_SQL, data_dir)
