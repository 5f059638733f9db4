"""Generate a complete synthetic dataset by sampling from small sets of edge-case values.

Ties, boundary values, nulls, duplicates and 64-bit ids are common, one film is a hot key with a third of the
records, and some response bodies are deliberately malformed.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from cineledger.schemas import TABLES
from cineledger.sources.tables import table_path
from tests.builders import make_arrow_table

HOT_FILM_ID = 2**40 + 7
FILM_IDS = [HOT_FILM_ID, -3, 0, *range(1, 120), *(2**53 + n for n in range(20))]
CACHED_GENRES = {
    1: "Thriller",
    2: "TV Movie",
    2**35: "Épopée",
    4: " eSports ",
    5: 'A, "B"',
    6: "😀",
    7: "Ｍ",
}
STORED_GENRES = {
    1: "Thriller",
    2: "TV movie",
    2**35: "Épopée",
    4: " eSports ",
    6: "😀",
    7: "Ｍ",
    8: "Old",
    9: "Unused",
}
TITLES = [
    "Alpha",
    " alpha ",
    "ALPHA",
    "Émile",
    "émile",
    'a "b", c',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    " ",
    "",
    "😀",
    "Ｍ",
]
AMOUNTS = [
    1,
    3,
    1003,
    2000,
    2001,
    4000,
    4001,
    10_000_000,
    50_000_000,
    150_000_000,
    150_000_001,
    2**33,
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "0",
    "-5",
    "n/a",
    "1e6",
    "12.0",
    "12.5",
    " 700 ",
    "+700",
    "007",
    "1e400",
    "9" * 20,
    "NaN",
]
BAD_BODIES = [
    None,
    "",
    " ",
    "[]",
    "null",
    "12",
    "<html>",
    '{"results": [',
    '{"results": []} x',
    "{}",
    '{"data": {"results": []}}',
]
FETCH_START = datetime(2026, 2, 27, 23, tzinfo=UTC)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Write all nine tables. The output is deterministic for a given seed."""
    generator = _TableGenerator(seed)
    for name, fields in TABLES.items():
        records = list(getattr(generator, name)())
        generator.shuffle(records)
        pq.write_table(make_arrow_table(fields, records), table_path(output_dir, name))


class _TableGenerator(random.Random):
    def mostly(
        self, common_values: list, rare_values: list, rare_probability: float = 0.1
    ):
        return self.choice(
            rare_values if self.random() < rare_probability else common_values
        )

    def film(self) -> int:
        return self.mostly(FILM_IDS, [HOT_FILM_ID], 1 / 3)

    def some_of(self, record: dict) -> dict:
        """Return a copy of the record with a few random keys dropped and a few values set to null."""
        return {
            key: self.mostly([value], [None], 0.05)
            for key, value in record.items()
            if self.random() > 0.05
        }

    def genre_ids(self, genres=CACHED_GENRES) -> list | None:
        return self.mostly([self.choices([*genres, None], k=self.randrange(4))], [None])

    def genre_objects(self) -> list | None:
        ids = self.genre_ids()
        return ids and [
            self.mostly([{"id": genre_id, "name": "ignored"}], [None])
            for genre_id in ids
        ]

    def answer(
        self, response_id: int, body: dict, error_statuses=(429, 500, None)
    ) -> dict:
        return {
            "response_id": response_id,
            "fetched_at": FETCH_START
            + timedelta(
                minutes=20 * self.randrange(12), microseconds=self.mostly([0], [1])
            ),
            "http_status": self.mostly([200], list(error_statuses), 0.2),
            "body": self.mostly([json.dumps(body)], BAD_BODIES),
        }

    def raw_genres(self):
        return (
            {"id": genre_id, "name": name} for genre_id, name in CACHED_GENRES.items()
        )

    def genres(self):
        return (
            {"genre_id": genre_id, "name": name}
            for genre_id, name in STORED_GENRES.items()
        )

    def raw_films(self):
        for name in (
            "films_2010.json",
            "films_B +%20#.json",
            "films_a=1.json",
            "films_import.json",
            "films_z[1].json",
        ):
            error_rate = 0.15 if "import" in name else 0
            for index in range(70):
                yield {
                    "src_file": name,
                    "src_pos": index * 3 + 1,
                    "id": self.mostly([self.film()], [None], error_rate),
                    "imdb_id": self.choice([None, "", "zz1", " zz2 "]),
                    "title": self.mostly(TITLES, [None]),
                    "original_title": self.choice([None, "", "Original"]),
                    "release_date": self.mostly(
                        ["2000-01-01", "2009-12-31", "2010-01-01", "2026-12-31"],
                        [
                            None,
                            "",
                            "2010",
                            "2010-02-30",
                            "1999-12-31",
                            "2027-01-01",
                            "0000-01-01",
                            "2010-1-1",
                        ],
                        0.2,
                    ),
                    "budget": self.mostly(
                        list(map(str, AMOUNTS)), EDGE_CASE_NUMBERS, error_rate
                    ),
                    "revenue": self.mostly(
                        [*map(str, AMOUNTS), "2.5e3"], EDGE_CASE_NUMBERS, error_rate
                    ),
                    "runtime": self.mostly(
                        [None, "0", "1", "95", "1000", "1001"],
                        EDGE_CASE_NUMBERS,
                        error_rate,
                    ),
                    "vote_count": self.mostly(
                        ["100", "101", "5000"], ["99", *EDGE_CASE_NUMBERS], error_rate
                    ),
                    "vote_average": self.mostly(
                        [None, "0", "10", "7.495", "6.125", "1.005", ".5"],
                        ["10.5", "-1", "99.995", "", "x"],
                        error_rate,
                    ),
                    "popularity": self.mostly(
                        [None, "0.0005", "1e-5", "12.3455", "9999999.9994"],
                        ["x"],
                        error_rate,
                    ),
                    "original_language": self.choice(
                        [None, "", "en", "EN", "pt-BR", "😀😀😀"]
                    ),
                    "overview": self.choice([None, "", " ", "one two", "two three"]),
                    "genres": self.genre_objects(),
                    "genre_ids": self.genre_ids(),
                }

    def films(self):
        for index, tmdb_id in enumerate(
            [*self.sample(FILM_IDS, 70), *range(1000, 1230)]
        ):
            year = self.mostly(
                [2000, 2008, 2009, 2010, 2012, 2025, 2026], [None, 1985, 2031]
            )
            yield {
                "film_id": index if index < 290 else 2**34 + index,
                "tmdb_id": tmdb_id,
                "imdb_id": self.mostly([f"zz{self.randrange(600)}"], [None, ""], 0.3),
                "title": self.mostly(TITLES, ["long " * 9000], 0.01),
                "release_date": self.mostly(
                    [date(year or 2020, 1, self.randint(1, 3))], [None]
                ),
                "release_year": year,
                "budget": self.mostly([*AMOUNTS, self.randrange(1, 5000)], [0, -5]),
                "revenue": self.mostly([*AMOUNTS, self.randrange(1, 5000)], [0, -5]),
                "runtime": self.choice([None, 0, 90, 91]),
                "vote_count": self.choice([99, 100, 5000]),
                "vote_average": self.mostly(
                    list(map(Decimal, ["0.00", "6.13", "7.49", "7.50", "10.00"])),
                    [None],
                ),
                "popularity": self.choice(
                    [None, Decimal("0.001"), Decimal("9999999.999")]
                ),
                "original_language": self.choice(
                    [None, "en", "EN", "fr", "de", "es", "it", "ja", "ko", "é"]
                ),
                "created_at": datetime(2025, 10, 26, 1, 30, 0, 1, tzinfo=UTC),
                "updated_at": FETCH_START + timedelta(days=self.choice([-30, 10, 400])),
            }

    def film_genres(self):
        for film_id in [*range(295), *range(2**34 + 290, 2**34 + 303)]:
            for genre_id in self.mostly(
                [self.sample([1, 2, 2**35, 4, 6, 7, 8, 77], self.randrange(4))],
                [[1]],
                1 / 3,
            ):
                yield {"film_id": film_id, "genre_id": genre_id}

    def genre_payloads(self):
        for response_id in range(12):
            entries = [
                {"id": 1, "name": "Replaced"},
                None,
                {"id": 3},
                {"name": "No id"},
                *self.raw_genres(),
            ]
            entries.append({"id": 2, "name": f"Renamed {response_id}"})
            yield self.answer(
                response_id, {"genres": self.mostly([entries], [None], 0.3)}
            )

    def discover_pages(self):
        for response_id in range(90):
            year = self.mostly([2000, 2013, 2026], [1999, 2027])
            results = [
                self.mostly([self.some_of(self.listed_film(year))], [None], 0.03)
                for _ in range(self.randrange(14))
            ]
            body = self.some_of(
                {
                    "total_pages": self.choice([0, 2, 3, 5, 5, 9, 501]),
                    "results": results,
                }
            )
            request = {"request_year": year, "listing_id": self.choice([1, 2, 2**33])}
            yield self.answer(response_id, body) | request | {
                "page_no": self.mostly([1, 2, 3, 4], [0, 500, 501])
            }

    def listed_film(self, year: int) -> dict:
        return {
            "id": self.film(),
            "title": self.choice(TITLES),
            "original_title": self.choice(["", "Original"]),
            "release_date": self.mostly(
                [f"{year}-02-03"], ["", f"{year}", f"{year}-02-30", "1990-01-01"]
            ),
            "original_language": self.choice(["en", "", "pt-BR"]),
            "vote_count": self.mostly([100, 2**33], [99]),
            "vote_average": self.mostly([7, 7.495, 0.1], [10.5]),
            "popularity": self.choice([1e-5, 3, 12.3455]),
            "adult": self.mostly([False], [True]),
            "video": self.mostly([False], [True]),
            "genre_ids": self.genre_ids(),
        }

    def film_details(self):
        for response_id in range(420):
            body = {
                "imdb_id": self.choice(["", "zz1"]),
                "budget": self.mostly(AMOUNTS, [0, -5]),
                "revenue": self.mostly(AMOUNTS, [0, -5]),
                "runtime": self.choice([0, 95, 1001]),
                "genres": self.genre_objects(),
            }
            yield self.answer(
                response_id, self.some_of(body), (404, 404, 429, None)
            ) | {"id": self.film()}

    def film_updates(self):
        for update_id in self.sample(range(2**33, 2**33 + 900), 900):
            fetched_at = FETCH_START + timedelta(
                days=self.mostly(list(range(24)), [95]), hours=self.choice([0, 1])
            )
            delay = self.mostly(
                [timedelta(0), timedelta(hours=24)],
                [timedelta(1, 0, 1), timedelta(days=30)],
            )
            record = {
                "update_id": update_id,
                "fetched_at": fetched_at,
                "landed_at": fetched_at + delay,
                "id": self.mostly([self.film()], [None], 0.03),
                "imdb_id": self.choice([None, "", "zz1"]),
                "title": self.mostly(TITLES, [None], 0.03),
                "release_date": self.mostly(
                    [date(2026, 3, 4), date(2026, 2, 1), date(2000, 1, 1)],
                    [None, date(1999, 1, 1)],
                ),
                "budget": self.mostly([2000, 2000, 2000, 3], [None, 0], 0.03),
                "revenue": self.mostly(AMOUNTS, [None, -5], 0.03),
                "runtime": self.choice([None, 0, 95, 1001]),
                "vote_count": self.mostly([100], [None, 99], 0.03),
                "vote_average": self.mostly(
                    [None, 0.0, 7.495, 10.0], [10.5, float("nan")], 0.03
                ),
                "popularity": self.mostly(
                    [None, 12.3455], [9999999.9995, float("inf")], 0.03
                ),
                "original_language": self.choice([None, "en", "pt-BR"]),
                "genre_ids": self.genre_ids({**CACHED_GENRES, 8: "Old", 77: "Unknown"}),
            }
            yield from [record] * self.mostly([1], [2, 3])
