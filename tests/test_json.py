import tracemalloc
from random import Random

import pytest
from pyspark.sql import functions as F

from baleyard.functions import json_values
from baleyard.functions.envelope import with_index_entry
from baleyard.functions.json_shapes import count_array_violations, extract_payload_nodes
from baleyard.functions.json_values import (
    REFUSED,
    VARIANT,
    is_invalid_json,
    with_json_struct,
    with_parsed_json,
)
from baleyard.functions.schema_patterns import build_schema_pattern
from baleyard.functions.strict_json import loads
from baleyard.operators.lines import parse_data_lines
from baleyard.plans.inputs import InputTables
from tests.brute_force.archive import DATA_COLUMNS, read_data_line
from tests.brute_force.payloads import _find_violations
from tests.brute_force.tools import INVALID, Record, parse_json
from tests.odd_fleet import INVALID_JSON, EDGE_CASE_VALUES
from tests.support import assert_same_rows, make_data_line, index_line

DEEP_NESTING_LEVELS = 30_000


def generate_mutations(texts, count):
    """Yield ``count`` fuzzed inputs, each a seed text with one or two random edits."""
    rng = Random(3)
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            insertion = rng.choice(["", *'{}[]",:\\ 0-.eE+\t\r\x0c\x7fu/é'])
            text = text[:position] + insertion + text[position + rng.randint(0, 1) :]
        yield text


def make_lines_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "number int, line string")


def test_json_validation_matches_strict_decoder(spark):
    seeds = [
        *EDGE_CASE_VALUES,
        *INVALID_JSON,
        '{"a":[1.5e3,true,null,{"b":"c\\n"}],"d":-0.1}',
    ]
    templates = ['"\\u00@0"', '"\\\\u@"', '"\\@"', '"@"', "1@", "@1", "true@", "[1@2]"]
    character_cases = [
        template.replace("@", chr(code))
        for template in templates
        for code in range(0x500)
    ]
    texts = [*seeds, *character_cases, *generate_mutations(seeds, 20_000)]
    result_df = make_lines_df(spark, texts).select(
        "line", is_invalid_json(F.col("line"))
    )
    assert_same_rows(result_df, [(text, parse_json(text) is INVALID) for text in texts])


def test_python_validator_matches_strict_decoder():
    spaced_json = ' { "a" : [ 1.5e3 , true , null , { } , [ ] , { "b" : "c\\n\\u00e9" } ] , "a" : -0.1E+2 } '
    seeds = [
        *EDGE_CASE_VALUES,
        *INVALID_JSON,
        spaced_json,
        spaced_json.replace(" ", ""),
    ]
    texts = [
        *seeds,
        *generate_mutations(seeds, 10_000),
        *generate_mutations(seeds[-2:], 20_000),
    ]
    assert [
        text
        for text in texts
        if json_values._is_invalid(text) != (parse_json(text) is INVALID)
    ] == []


@pytest.mark.parametrize(
    ("start", "part", "middle", "closer", "end"),
    [
        ('{"a":0,"a":[', '{"t":1.5},', "0", "", "]}"),
        ("", "[", "0", "]", ""),
        ('"', "x\\n", "", "", '"'),
    ],
    ids=["wide", "deep", "escapes"],
)
def test_validation_peak_memory_is_below_input_size(start, part, middle, closer, end):
    # Validate synthetic JSON both intact and with its last character deliberately removed.
    valid_json = (
        start + part * DEEP_NESTING_LEVELS + middle + closer * DEEP_NESTING_LEVELS + end
    )
    texts = [valid_json, valid_json[:-1]]
    tracemalloc.start()
    try:
        assert list(map(json_values._is_invalid, texts)) == [False, True]
        assert tracemalloc.get_traced_memory()[1] < len(valid_json)
    finally:
        tracemalloc.stop()


def test_envelope_parsing_matches_python_reference(spark):
    seeds = [
        make_data_line("/a/b.c.json", payload)
        for payload in ("1", '{"Raw":[{}],"x":"}"}')
    ]
    texts = list(generate_mutations(seeds, 10_000))
    parsed_df = parse_data_lines(make_lines_df(spark, texts)).select(
        "line", "readable", *DATA_COLUMNS.split()
    )
    expected = [
        read_data_line(Record(line=text)).pick(f"line readable {DATA_COLUMNS}")
        for text in texts
    ]
    assert_same_rows(parsed_df, expected)


def test_index_entry_fast_path_matches_json_parser(spark):
    seeds = [
        index_line(name, size)
        for name in ("/a/b.json", "")
        for size in (0, 7, 10**18 - 1, 2**63)
    ]
    lines_df = spark.createDataFrame(
        list(enumerate([*seeds, *generate_mutations(seeds, 2000)])),
        "n int, line string",
    )
    # A leading space forces the JSON parser path without changing any value.
    parsed_df = with_index_entry(lines_df, F.concat(F.lit(" "), "line"))
    assert_same_rows(with_index_entry(lines_df, F.col("line")), parsed_df.collect())


def test_invalid_utf8_is_preserved_in_payloads_and_replaced_in_filenames(spark):
    # Synthetic lines with a deliberately invalid UTF-8 byte.
    lines = [
        make_data_line(name, '"?"').encode().replace(b"?", b"\xff")
        for name in ("/a", "/a?")
    ]
    binary_df = spark.createDataFrame([(line,) for line in lines], "line binary")
    parsed_df = parse_data_lines(binary_df.selectExpr("string(line) AS line"))
    result_df = parsed_df.selectExpr("binary(filename)", "binary(raw)")
    assert_same_rows(result_df, [(b"/a", b'"\xff"'), ("/a\ufffd".encode(), b'"\xff"')])


def test_parsing_has_no_depth_or_length_limit(spark):
    nested = "[" * DEEP_NESTING_LEVELS + '1,"x"' + "]" * DEEP_NESTING_LEVELS
    long_key = "k" * 60_000
    long_text = "x" * 21_000_000
    texts = [
        f'{{"deep":{nested},"n":7}}',
        f'{{"{long_key}":{"9" * 9000},"n":7}}',
        f'{{"text":"{long_text}","n":7}}',
    ]
    line = F.col("line")
    schema = f"struct<n: bigint, deep: variant, {long_key}: variant, text: string>"
    parsed_df = with_parsed_json(
        with_json_struct(make_lines_df(spark, texts), "value", line, schema), line
    )
    assert_same_rows(
        parsed_df.select(is_invalid_json(line), "value", count_array_violations()),
        [
            (False, (7, nested, None, None), (1, DEEP_NESTING_LEVELS - 1)),
            (False, (7, None, "9" * 9000, None), (0, 0)),
            (False, (7, None, None, long_text), (0, 0)),
        ],
    )


def test_native_traversal_handles_typical_payloads_and_matches_python_fallback(spark):
    seeds = [
        *EDGE_CASE_VALUES,
        '{"a/~":[1.5,[2,{"b.c":"2024-02-29"}],null,{}],"t":"2024-01-01T00:00:00Z","":[true,""]}',
    ]
    nested = "[" * 900 + '{"a":1},2' + "]" * 900
    texts = [
        text
        for text in (*seeds, nested, *generate_mutations(seeds, 3000))
        if parse_json(text) is not INVALID
    ]
    parsed_df = with_parsed_json(make_lines_df(spark, texts), F.col("line"))
    fallback_lines = {
        row.line
        for row in parsed_df.where(F.col(REFUSED).isNotNull()).select("line").collect()
    }
    assert (
        fallback_lines.isdisjoint([seeds[-1], nested])
        and len(fallback_lines) < len(texts) / 5
    )

    columns = [
        "number",
        F.sort_array(extract_payload_nodes()),
        count_array_violations(),
    ]
    fallback_df = parsed_df.withColumns(
        {VARIANT: F.lit(None).cast("variant"), REFUSED: F.col("line")}
    )
    assert_same_rows(parsed_df.select(*columns), fallback_df.select(*columns).collect())


@pytest.mark.parametrize("middle", ["NaN", "[] NaN", "1,", "}", "[", '"'])
def test_loads_rejects_deeply_nested_syntax_errors(middle):
    with pytest.raises(ValueError):
        loads("[" * DEEP_NESTING_LEVELS + middle + "]" * DEEP_NESTING_LEVELS)


def test_json_struct_uses_last_duplicate_key_without_type_coercion(spark):
    texts = [
        '{"v":"7"}',
        '{"v":"x","v":7}',
        '{"v":7,"v":7.0}',
        '{"V":7}',
        '{"v":1,"v":-1e999}',
        '{"v":7}!',
    ]
    df = make_lines_df(spark, texts)
    for data_type in ("string", "bigint", "double"):
        df = with_json_struct(df, data_type, F.col("line"), f"struct<v: {data_type}>")
    assert_same_rows(
        df.select("number", "string.v", "bigint.v", "double.v"),
        [
            (0, "7", None, None),
            (1, None, 7, 7.0),
            (2, None, None, 7.0),
            (3, None, None, None),
            (4, None, None, float("-inf")),
            (5, None, None, None),
        ],
    )


def test_schema_regex_matches_most_valid_payloads_without_false_positives(spark, odd):
    schemas = {schema.schema_id: schema for schema in odd.registry.values()}
    loaded_lines = [
        line for line in odd.checked_lines if line.fate == "loaded" and line.raw
    ]
    cases = {(line.schema_id, line.raw) for line in loaded_lines}
    cases |= {
        (line.schema_id, text)
        for line in loaded_lines[::5]
        for text in generate_mutations([line.raw], 300)
    }
    validity_by_case = {
        (schema_id, text): not any(
            _find_violations("raw", value, schemas[schema_id].fields)
        )
        for schema_id, text in cases
        if (value := parse_json(text)) is not INVALID
    }
    patterns_df = InputTables(spark, odd.data_dir).published.withColumn(
        "pattern", build_schema_pattern(F.col("columns"))
    )
    cases_df = spark.createDataFrame(
        list(validity_by_case), "schema_id long, text string"
    ).join(patterns_df, "schema_id")
    match_validity = [
        validity_by_case[row]
        for row in cases_df.where("text RLIKE pattern")
        .select("schema_id", "text")
        .collect()
    ]
    assert (
        all(match_validity)
        and len(match_validity) > 0.7 * sum(validity_by_case.values())
        and not all(validity_by_case.values())
    )
