"""Test dump line parsing against Python's JSON parser on synthetic, deliberately corrupted lines."""

import json
import random

from launchlens.sources.dumps import REVIEW_DUMPS, parse_lines
from tests.support import review

JSON_TYPES = {
    "parent_asin": (str,),
    "timestamp": (int,),
    "rating": (int, float),
    "title": (str,),
    "text": (str,),
    "helpful_vote": (int,),
    "verified_purchase": (bool,),
}
VALID_LINE = json.dumps(
    review(
        "007",
        title='"é"\\',
        text="a\n😍",
        rating=4.5,
        images=[{"small_image_url": "s"}],
        extra={"a": [1, {}]},
    ),
    ensure_ascii=False,
)


def make_corrupted_lines() -> list[str]:
    """Mutate VALID_LINE by truncation, deletion and insertion at every position, plus random substitutions."""
    rng = random.Random(0)
    noise_tokens = [*'{}[]",:\\ 0-.e\t', "null", "}]}", '{"_hash": 1}']
    positions = range(len(VALID_LINE) + 1)
    lines = [VALID_LINE[:pos] for pos in positions] + [
        VALID_LINE[:pos] + VALID_LINE[pos + 1 :] for pos in positions
    ]
    lines += [
        VALID_LINE[:pos] + token + VALID_LINE[pos:]
        for pos in positions
        for token in noise_tokens
    ]
    for line in rng.choices(lines, k=3_000):
        pos = rng.choice(positions)
        lines.append(line[:pos] + rng.choice(noise_tokens) + line[pos + 1 :])
    return lines


def expected_fields(line: str) -> dict | None:
    try:
        record = json.loads(line)
    except ValueError:
        return None
    if not isinstance(record, dict):
        return None
    fields = {
        name: record[name] if type(record.get(name)) in types else None
        for name, types in JSON_TYPES.items()
    }
    return None if None in (fields["parent_asin"], fields["timestamp"]) else fields


def test_parse_lines_matches_strict_parser_on_corrupted_lines(spark):
    lines = make_corrupted_lines()
    lines_df = spark.createDataFrame(
        [(str(i), line) for i, line in enumerate(lines)], ["file_name", "line"]
    )
    rows = parse_lines(lines_df, REVIEW_DUMPS).collect()
    assert len(rows) == len(lines)
    for row in rows:
        line = lines[int(row.file_name)]
        actual = {name: row[name] for name in JSON_TYPES} if row.usable else None
        assert actual == expected_fields(line), line
        assert row.line == (None if row.usable else line)
