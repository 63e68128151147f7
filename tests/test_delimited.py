"""Test ingestion of raw dataset folders. The malformed lines are synthetic test data."""

import json

import pytest

from matinee.jobs.ingest import load_datasets, load_files
from matinee.sources.delimited import COLON_LAYOUT, TAB_LAYOUT, read_dataset, read_files
from matinee.sources.line_archive import unpack_lines
from tests.compare import rows

VALID_RATING_LINES = {
    "1::2::3.5::4": (1, 2, 3.5, 4),
    "::::::": (None, None, None, None),
    "-9223372036854775808::007::-1::9223372036854775807": (
        -(2**63),
        7,
        -1.0,
        2**63 - 1,
    ),
}
INVALID_RATING_LINES = [
    "user::item::rating::ts",
    "1::2::3",
    "1::2::3::4::",
    "1:::2::3::4",
    " 1::2::3::4",
    "+1::2::3::4",
    "1::2::3.::4",
    "1::2::1e3::4",
    "1::2::NaN::4",
    "1::2.0::3::4",
    "1::2::3::4\x85",
    "9223372036854775808::2::3::4",
    '"1"::2::3::4',
    " ",
]


def write(folder, file_name, lines):
    folder.mkdir(exist_ok=True)
    (folder / file_name).write_bytes(
        "".join(f"{line}\n" for line in lines).encode("latin-1")
    )
    return str(folder)


def make_wide_line(item_id, title, genre_flags):
    return "|".join(
        [
            item_id,
            title,
            "no date",
            "",
            "link",
            *genre_flags,
            *["0"] * (19 - len(genre_flags)),
        ]
    )


@pytest.mark.parametrize(
    "file_format", [COLON_LAYOUT.ratings, TAB_LAYOUT.ratings], ids=["colon", "tab"]
)
def test_parses_valid_ratings_and_rejects_malformed_lines(spark, tmp_path, file_format):
    valid, invalid = (
        [line.replace("::", file_format.separator) for line in lines]
        for lines in (VALID_RATING_LINES, INVALID_RATING_LINES)
    )
    parsed = read_files(
        spark,
        [write(tmp_path / "a", file_format.file_name, [*valid, "", *invalid])],
        file_format,
    )
    assert set(rows(parsed.accepted)) == {
        ("a", *values) for values in VALID_RATING_LINES.values()
    }
    assert rows(parsed.rejected, "raw_line") == sorted((line,) for line in invalid)


def test_preserves_special_characters_in_titles(spark, tmp_path):
    title = ' "Café": Noir\\, ÿ\x85\t#1 '
    lines = [f"1::{title}::A|B", "2::::", "3:::x::y", "::no id::x", "4::a::b::c"]
    parsed = read_files(
        spark,
        [write(tmp_path / "50% [new]+old", "movies.dat", lines)],
        COLON_LAYOUT.items,
    )
    assert rows(parsed.accepted.drop("folder")) == [
        (1, title, "A|B"),
        (2, None, None),
        (3, ":x", "y"),
    ]
    assert rows(parsed.rejected, "folder") == [("50% [new]+old",)] * 2


def test_converts_genre_flags_to_names(spark, tmp_path):
    lines = [
        make_wide_line("1", "Été", ["1", "01", "2", "", "-1", "1"]),
        make_wide_line("2", "", ["0", "99999999999"]),
        make_wide_line("3", "bad flag", ["x"]),
        make_wide_line("4", "a|b", []),
    ]
    parsed = read_files(
        spark, [write(tmp_path / "a", "u.item", lines)], TAB_LAYOUT.items
    )
    assert rows(parsed.accepted) == [
        ("a", 1, "Été", "unknown|Action|Comedy"),
        ("a", 2, None, "unknown"),
    ]


def test_prefers_colon_layout_and_continues_after_invalid_folder(spark, tmp_path):
    contents = {
        "ratings.dat": ["1::1::1::1", "x"],
        "movies.dat": ["1::a::b"],
        "u.data": ["1\t1\t1\t1"] * 2,
        "u.item": [],
    }
    folders = {
        "both": contents,
        "old": ["ratings.dat", "u.data", "u.item"],
        "odd": ["movies.dat", "u.data"],
    }
    (tmp_path / "in").mkdir()
    for folder, file_names in folders.items():
        for file_name in file_names:
            write(tmp_path / "in" / folder, file_name, contents[file_name])
    summary_df = load_datasets(spark, str(tmp_path / "in"), str(tmp_path))
    assert rows(summary_df) == [
        ("both", "colon", 1, 1, 1),
        ("odd", "missing", 0, 0, 0),
        ("old", "tab", 2, 0, 0),
    ]
    assert list(json.loads((tmp_path / "errors.json").read_text())) == ["odd"]
    with pytest.raises(
        FileNotFoundError,
        match="neither ratings.dat with movies.dat nor u.data with u.item",
    ):
        read_dataset(spark, str(tmp_path / "in" / "odd"))


def test_unpacks_archive_as_latin_1(table, tmp_path):
    lines_df = table(
        [("a b", "movies.dat", "1::Café::")],
        "folder string, file_name string, raw_line string",
    )
    unpack_lines(lines_df, str(tmp_path))
    (part_file,) = (tmp_path / "datasets" / "a b" / "movies.dat").glob("part-*")
    assert part_file.read_bytes() == b"1::Caf\xe9::\n"


def test_missing_input_returns_no_rows(spark, tmp_path):
    assert (
        rows(
            load_files(
                spark, str(tmp_path / "absent"), COLON_LAYOUT.ratings, str(tmp_path)
            )
        )
        == []
    )
