"""Landing lines that are long or end oddly are judged, not fatal. All lines are made up."""

from vaultline.sources.csv_lines import parse_lines
from vaultline.specs import STAGING


def reasons(spark, entity, lines):
    rows = [(f"landing/2024-01-01/feed/{entity}.csv", i, line) for i, line in enumerate(lines)]
    parsed = parse_lines(spark.createDataFrame(rows, "file STRING, line_no BIGINT, line STRING"), STAGING[entity])
    return [r.reason for r in parsed.orderBy("line_no").collect()]


def test_long_fields_and_many_commas(spark):
    long = "x" * 200_000
    assert reasons(spark, "dialogs", [f'1,2024-01-01 00:00:00,2,3,"{long}",4', "," * 100_000, f'1,"{long}',
                                      '1,2024-01-01 00:00:00,2,3,"a ""b"", c",4']) == [
        "too_long:message", "field_count", "field_count", None]


def test_trailing_carriage_return_is_not_part_of_a_number_or_time(spark):
    assert reasons(spark, "users", ["1,a,2024-01-01 00:00:00,x,30\r", "2,a,2024-01-01 00:00:00\r,x,30",
                                    "3,a,2024-01-01 00:00:00,x,30"]) == ["bad_type:age", "bad_type:registration_dt", None]
