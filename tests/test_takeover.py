"""A small vault with foreign keys, made up for the test."""

from pyspark.sql import functions as F

from vaultline.functions.keys import hash_key, link_key
from vaultline.operators.takeover import translate_keys
from vaultline.specs import AUDIT_DDL, VAULT_DDL


def test_keys_follow_from_ids(spark):
    made_up = {"h_users": [(-1, 1, None), (-2, 2, None)], "h_groups": [(-1, 1, None)], "h_dialogs": [(-1, 1, None), (-2, 2, None)],
               "l_user_message": [(70, -1, -2), (71, -2, -2)],  # message first, then its sender, 2
               "l_user_group_activity": [(90, -2, -1)], "s_auth_history": [(90, None, "add", None)] * 2,
               "s_user_socdem": [(-2, "DE", None)]}
    old = {t: spark.createDataFrame([(*r, None, "s3") for r in made_up.get(t, [])], f"{ddl}, {AUDIT_DDL}")
           for t, ddl in VAULT_DDL.items()}
    new = translate_keys(old)
    assert set(new) == set(VAULT_DDL) and all(new[t].columns == old[t].columns for t in new)

    def key(column):
        return spark.range(1).select(column).first()[0]

    one, two = (key(hash_key(F.lit(i))) for i in (1, 2))
    assert sorted(tuple(r)[:3] for r in new["l_user_message"].collect()) == sorted(
        (key(link_key(F.lit(message), F.lit(2))), two, hk) for message, hk in ((1, one), (2, two)))
    activity = key(link_key(F.lit(1), F.lit(2)))
    assert [tuple(r)[:3] for r in new["l_user_group_activity"].collect()] == [(activity, two, one)]
    assert [r[0] for r in new["s_auth_history"].collect()] == [activity] * 2
    assert [tuple(r)[:2] for r in new["s_user_socdem"].collect()] == [(two, "DE")]
