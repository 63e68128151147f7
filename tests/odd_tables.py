"""Synthetic input tables covering the edge cases that their key constraints allow.

IDs span the 64-bit range, most keys are skewed so that one value holds a third of the rows, ties are
frequent, every nullable column has nulls, and each table is a directory of multiple Parquet files.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from matinee.sources.tables import SCHEMAS, table_path
from tests import samples

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<float>": pa.list_(pa.float32()),
}
USER_IDS = [0, -(2**63), 2**63 - 1, 2**53 + 1, 2**53, *range(-5, -1), *range(1, 25)]
ITEM_IDS = [-1, 2**63 - 1, -(2**63), 2**53 + 1, 2**53, *range(45)]
TIMESTAMPS = [0, -(2**63), 2**63 - 1, -1, *range(100, 110)]
WORDS = "red Red the of river Café ÉTÉ Ζήτα カゼ 🎬 x 1999 ２００１ sci_fi a-b \\ \" ' ' , 𝒜𝒜 ＡＡ".split()
FIELDS = [
    "1",
    "22",
    "3",
    "",
    "-4",
    "007",
    "2.5",
    "1.",
    "x",
    " 1",
    "1e2",
    str(2**63),
    str(2**63 - 1),
]


class RandomDataGenerator(random.Random):
    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def optional(self, *values):
        return tuple(None if self.random() < 0.06 else value for value in values)

    def time(self):
        return datetime(2023, 12, 30) + timedelta(
            days=self.randrange(10), microseconds=self.choice([-1, 0, 10**10])
        )

    def title(self):
        return " ".join(self.choices(WORDS, k=self.choice([0, 1, 2, 3, 4, 200])))

    def rating(self, user_ids):
        rating = self.choice([-1.0, 0.0, 1.0, 3.5, 3.5, 5.0, 10.0])
        return self.optional(
            self.skewed(user_ids),
            self.skewed(ITEM_IDS[:-5]),
            rating,
            self.skewed(TIMESTAMPS),
        )

    def item_list(self):
        return list(
            self.optional(
                *self.choices([*ITEM_IDS, 999], k=self.choice([0, 1, 3, 8, 150]))
            )
        )

    def factors(self):
        return self.choice(
            [[0.0] * 50, [0.25] * 50, *[[self.gauss(0, 1) for _ in range(50)]] * 4]
        )

    def line(self, file_name):
        if file_name == "ratings.dat" and self.random() < 0.7:
            return f"{self.skewed(range(8))}::{self.randrange(25)}::{self.randrange(1, 6)}::{self.randrange(3)}"
        separator, n_fields = {
            "u.data": ("\t", 4),
            "u.item": ("|", 24),
            "movies.dat": ("::", 3),
        }.get(file_name, ("::", 4))
        fields = self.choices(
            FIELDS[:4], k=n_fields + self.choice([0] * 8 + [-1, 1, -n_fields])
        )
        if fields:
            fields[self.randrange(len(fields))] = self.choice([*FIELDS, 'É: "a\\', ":"])
        return separator.join(fields)


def edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    rng = RandomDataGenerator(seed)
    feed = [
        (event - 3, *rng.rating(USER_IDS[:20] + [70, 71, 72]), rng.time())
        for event in range(300)
    ]
    candidates = [
        (user, ranker, slot, rng.skewed(ITEM_IDS), *rng.optional(rng.choice(scores)))
        for user in USER_IDS[:12] + [70, 80]
        for ranker in rng.sample(["collab", "content", "Collab", ""], 3)
        for scores in [
            rng.choice([[0.5], [1.0, 1.0 + 1e-9], [-2.0, 0.0, 0.125, 7.0, 1e6]])
        ]
        for slot in rng.sample(
            range(-2, 400), 120 if user == 0 else rng.choice([1, 4, 25])
        )
    ]
    folders = {
        "main": "ratings.dat movies.dat u.data u.item",
        "_old one": "u.data u.item Movies.dat ratings.dat",
    }
    files = [
        (folder, name)
        for folder, names in (folders | {"007": "u.item"}).items()
        for name in names.split()
    ]
    sessions = [(row[0], rng.time(), *row[2:]) for row in samples.sessions(400)[:400]]
    return {
        "ratings": [rng.rating(USER_IDS) for _ in range(600)]
        + [(0, -1, 3.5, 0)] * 200
        + [(60, None, 1.0, 1)],
        "rating_feed": feed + feed[:1] * 100 + feed[:40],
        "movies": [
            (item, *rng.optional(rng.title(), rng.choice(["", "Drama", "A|Sci-Fi"])))
            for item in ITEM_IDS[1:]
        ],
        "movies_wide": [
            (
                item,
                *rng.optional(
                    rng.title(), "", "", "", *rng.choices([0, 1, 2], [20, 2, 1], k=19)
                ),
            )
            for item in ITEM_IDS
        ],
        "stop_words": [("the",), ("of",), ("été",), ("it's",), ("RIVER",)],
        "dataset_lines": [
            (n, *file, rng.line(file[1])) for n, file in enumerate(files * 200)
        ],
        "rec_requests": [
            (n, *rng.optional(rng.skewed(USER_IDS)), rng.time())
            + rng.optional(
                rng.choice([-1, 0, 1, 10, 2**31 - 1]), rng.item_list(), rng.item_list()
            )
            for n in range(-2, 60)
        ],
        "candidate_lists": candidates + candidates[:30],
        "user_factors": [(user, rng.factors()) for user in USER_IDS[::2] + [71, 90]],
        "item_factors": [(item, rng.factors()) for item in ITEM_IDS[:30] + [500, 501]],
        "qoe_sessions": sessions + sessions[:1] * 150,
        "qoe_predictions": [
            (
                n,
                rng.skewed(["007", "a/b=c", "2024-01-01"]),
                rng.skewed(["erm", "iw", "É"]),
            )
            + (rng.choice(["val", "test"]),)
            + rng.optional(
                rng.choice([0, 0, 1, 1, 2]),
                rng.choice([-1.0, 0.0, 0.3, 0.5, 0.7, 1.0, rng.random()]),
            )
            + (
                rng.skewed([2**40, -1, 0]),
                rng.choice(["source", "target", "a,b"]),
                rng.time(),
            )
            for n in range(500)
        ],
    }


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    for name, rows in edge_case_rows(seed).items():
        schema = pa.schema(
            {
                column: ARROW_TYPES[data_type]
                for column, data_type in SCHEMAS[name].items()
            }
        )
        table_dir = Path(table_path(str(data_dir), name))
        table_dir.mkdir()
        for part in range(2):
            pq.write_table(
                pa.table(list(zip(*rows[part::2])), schema),
                table_dir / f"part-{part}.parquet",
            )
    return str(data_dir)
