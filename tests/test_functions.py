from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import create_df
from tickertalk.functions import numbers, records, text, times


@pytest.fixture
def check(spark):
    """Provide a helper that asserts a column function returns the expected output for each input."""

    def assert_outputs(column_fn, cases: dict, input_type: str = "string") -> None:
        input_df = create_df(
            spark, f"value {input_type}", [(value,) for value in cases]
        )
        assert dict(input_df.select("value", column_fn("value")).collect()) == cases

    return assert_outputs


def test_hashtags_match_only_at_start_or_after_ascii_whitespace(check):
    check(
        text.extract_hashtags,
        {
            '#A #b-c_d ##E a#no,#no "#no #f#no #café #1': [
                "#a",
                "#b-c_d",
                "##e",
                "#f",
                "#caf",
                "#1",
            ],
            "x\t#a\n#b\N{NO-BREAK SPACE}#c # ## x##d": ["#a", "#b"],
            "#\N{KELVIN SIGN}": [],
            None: None,
        },
    )


def test_extracts_tags_without_prefix_and_removes_hashtags(check):
    check(text.extract_tags, {"##Gold #gold": ["gold", "gold"]})
    check(text.remove_hashtags, {"#a b #c no#d": " b  no#d"})


def test_normalized_words(check):
    check(
        text.normalized_words,
        {
            'This, "É" ... @a\t#B it\'s:': ["this", "é", "@a", "#b", "it's:"],
            " ": [],
            None: None,
        },
    )


def test_split_verbatim_drops_only_trailing_empty_tokens(check):
    check(
        lambda value: text.split_verbatim(value, " "),
        {" a  b  ": ["", "a", "", "b"], "": [""], "  ": [], "a\t": ["a\t"]},
    )
    check(lambda value: text.split_verbatim(value, "."), {"a.b..": ["a", "b"]})


def test_link_domains(check):
    check(
        text.link_domain,
        {
            "HTTPS://WWW.A.example:80/x": "www.a.example",
            "http://": None,
            " http://a.b": None,
        },
    )
    check(
        text.linked_domains,
        {
            "http:// a.b/1 http://A.b https://  c.d http://http://e.f": [
                "a.b",
                "http",
                "e.f",
            ]
        },
    )


def test_numeric_parsers_return_null_for_invalid_input(check):
    invalid_cases = dict.fromkeys(["", "+1", " 1", "1\n", "1.", "1.2K", "NaN", "٣"])
    check(
        numbers.parse_integer,
        {
            **invalid_cases,
            "-007": -7,
            str(2**63 - 1): 2**63 - 1,
            str(2**63): None,
            "1.0": None,
        },
    )
    check(numbers.parse_decimal, {**invalid_cases, "-1.50": -1.5, "1e3": None})
    check(numbers.parse_number, {**invalid_cases, "1.5E3": 1500.0, "1e999": None})


def test_date_and_timestamp_parsers_return_null_for_invalid_input(check):
    check(
        times.parse_day,
        {
            "2016-02-29": date(2016, 2, 29),
            "2015-02-29": None,
            "2016-2-9": None,
            "0000-01-01": None,
        },
    )
    dst_gap_time = datetime(2015, 3, 8, 2, 30)
    check(
        times.parse_tweet_time,
        {
            "2015-03-08T02:30:00Z": dst_gap_time,
            "2015-03-08T24:00:00Z": None,
            "2015-03-08": None,
        },
    )
    check(
        times.parse_post_time,
        {"2015/3/8 2:30:0": dst_gap_time, "2015/3/8 2:30:60": None, "1420070400": None},
    )


def test_epoch_seconds_are_utc(check):
    check(
        times.epoch_day,
        {-1: date(1969, 12, 31), 86_400: date(1970, 1, 2), 2**62: None},
        "bigint",
    )
    format_cases = {
        1_425_781_800: "2015/03/08 02:30:00",
        -1: "1969/12/31 23:59:59",
        2**62: None,
    }
    check(
        lambda value: times.format_slashed(times.epoch_time(value)),
        format_cases,
        "bigint",
    )


def test_slice_start_buckets_values_before_and_after_origin(check):
    check(
        lambda value: times.slice_start(value, 100, 10),
        {99: 90, 100: 100, 109: 100, 110: 110, -1: -10},
        "bigint",
    )


def test_csv_parser_follows_standard_and_rejects_malformed_records(check):
    long_text = 'say ""hi"", ' * 50_000
    check(
        lambda record: F.transform(records.parse_csv_fields(record), records.csv_text),
        {
            'a,"b,""c""",,"",\\, d ,"e\r\nf","""",': [
                "a",
                'b,"c"',
                "",
                "",
                "\\",
                " d ",
                "e\r\nf",
                '"',
                "",
            ],
            "": [""],
            f'"{long_text}"': [long_text.replace('""', '"')],
            **dict.fromkeys(['a,"b', 'a"b', '"a"b', ' "a"', "a\nb"]),
        },
    )


def test_json_parser_requires_single_valid_object(check):
    deeply_nested_json = '{"b":' + "[" * 5000 + "]" * 5000 + ',"a":1}'
    invalid_inputs = [
        "",
        "null",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1} x',
        '{"a":1}]}',
        '{"a":1},{"a":2}',
        "{'a':1}",
        '{"a":1,"b":NaN}',
    ]
    check(
        lambda value: records.parse_json_object(value, "a string")["a"],
        {' {"a":1}\n': "1", deeply_nested_json: "1", **dict.fromkeys(invalid_inputs)},
    )


def test_json_parser_handles_very_long_strings(spark):
    document = F.concat(
        F.lit('{"a":"'), F.repeat(F.col("id").cast("string"), 21_000_000), F.lit('"}')
    )
    assert (
        spark.range(1)
        .select(F.length(records.parse_json_object(document, "a string")["a"]))
        .first()[0]
        == 21_000_000
    )


def test_correlation_is_null_when_either_column_is_constant(spark):
    points = [
        ("line", 1.0, 2.0),
        ("line", 2.0, 0.0),
        ("flat", 0.1, 1.0),
        ("flat", 0.1, 2.0),
        ("lone", 1.0, 1.0),
    ]
    correlations_df = (
        create_df(spark, "name string, x double, y double", points)
        .groupBy("name")
        .agg(numbers.pearson("x", "y"))
    )
    assert dict(correlations_df.collect()) == {"line": -1.0, "flat": None, "lone": None}
