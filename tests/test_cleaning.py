"""Tests for the film cleaning rules."""

from cineledger.operators import cleaning
from cineledger.plans.quarantine import quarantine_rejects
from tests.builders import raw_films, make_raw_record
from tests.support import collect_as_dict, rows

# Field overrides for a valid record, paired with the stage expected to reject it (None if it passes).
CLEANING_CASES = [
    ({"title": "", "original_title": "B"}, None),
    ({"title": "", "original_title": ""}, None),
    ({"title": ""}, "null_required"),
    ({"id": None}, "null_required"),
    ({"budget": "n/a"}, "null_required"),
    ({"budget": "1e6"}, None),
    ({"budget": "0", "revenue": "0"}, "range_budget"),
    ({"revenue": "-1"}, "range_revenue"),
    ({"vote_count": "99"}, "range_vote_count"),
    ({"vote_count": "100"}, None),
    ({"vote_average": "0"}, None),
    ({"vote_average": "10"}, None),
    ({"vote_average": "NaN"}, None),
    ({"vote_average": "10.5", "runtime": "0"}, "range_vote_average"),
    ({"runtime": "1001"}, None),
    ({"release_date": "2010-02-30"}, None),
    ({"release_date": "1999-12-31", "runtime": "0"}, "range_release_year"),
    ({"release_date": "2027-01-01"}, "range_release_year"),
]


def make_case_records(spark):
    return raw_films(
        spark,
        *(
            make_raw_record(film_id, **overrides)
            for film_id, (overrides, _) in enumerate(CLEANING_CASES)
        )
    )


def test_records_pass_or_are_rejected_at_first_failing_stage(spark):
    raw_df = make_case_records(spark)
    expected_stages = {pos: stage for pos, (_, stage) in enumerate(CLEANING_CASES)}
    assert rows(cleaning.clean(raw_df), "src_pos") == [
        (pos,) for pos, stage in expected_stages.items() if not stage
    ]
    assert collect_as_dict(
        cleaning.get_rejected_records(raw_df), "src_pos", "stage"
    ) == {pos: stage for pos, stage in expected_stages.items() if stage}


def test_report_counts_repairs_for_rows_dropped_by_last_stage(spark):
    normalized_df = cleaning.normalize(make_case_records(spark))
    report_df = cleaning.build_stage_report(
        normalized_df, cleaning.get_first_complete_records(normalized_df)
    )
    assert rows(report_df, "stage_no", "rows_in", "dropped", "repaired") == [
        (1, 18, 3, 0),
        (2, 15, 0, 0),
        (3, 15, 1, 0),
        (4, 14, 1, 0),
        (5, 13, 1, 0),
        (6, 12, 1, 0),
        (7, 11, 0, 2),
        (8, 11, 2, 0),
    ]


def test_report_includes_all_stages_for_empty_input(spark):
    normalized_df = cleaning.normalize(raw_films(spark))
    assert (
        rows(
            cleaning.build_stage_report(
                normalized_df, cleaning.get_first_complete_records(normalized_df)
            ),
            "rows_in",
            "rows_out",
        )
        == [(0, 0)] * 8
    )


def test_deduplicates_to_first_complete_record_before_range_checks(spark):
    raw_df = raw_films(
        spark,
        make_raw_record(1, budget="0"),
        make_raw_record(1),
        make_raw_record(2, budget=None),
        make_raw_record(2, title="Complete"),
        make_raw_record(3, title="Small letter", src_file="films_a.json"),
        make_raw_record(3, title="Capital", src_file="films_Z.json"),
    )
    assert collect_as_dict(cleaning.clean(raw_df), "tmdb_id", "title") == {
        2: "Complete",
        3: "Capital",
    }
    assert rows(
        cleaning.get_rejected_records(raw_df), "src_pos", "stage", "film_survives"
    ) == [
        (0, "range_budget", False),
        (1, "dup_tmdb_id", False),
        (2, "null_required", True),
        (4, "dup_tmdb_id", True),
    ]


def test_out_of_range_runtimes_and_long_language_codes_are_repaired(spark):
    values = [("0", "pt-BR"), ("1", ""), ("1000", "EN"), ("1001", None)]
    raw_df = raw_films(
        spark,
        *(
            make_raw_record(film_id, runtime=runtime, original_language=language)
            for film_id, (runtime, language) in enumerate(values)
        )
    )
    actual = rows(cleaning.clean(raw_df), "tmdb_id", "runtime", "original_language")
    assert actual == [(0, None, "pt"), (1, 1, None), (2, 1000, "EN"), (3, None, None)]


def test_genre_links_prefer_detail_genres_and_combine_duplicate_records(spark):
    raw_df = raw_films(
        spark,
        make_raw_record(1, genres=[{"id": 2}, None, {"id": 2}], genre_ids=[9]),
        make_raw_record(2, genres=[], genre_ids=[9, None]),
        make_raw_record(3, genres=[None, {"id": 2}], genre_ids=[9]),
        make_raw_record(4, genres=[{"name": "No id"}], genre_ids=[9]),
        make_raw_record(1, budget=None, genre_ids=[3]),
        make_raw_record(5, budget="0"),
    )
    assert rows(cleaning.get_clean_genre_links(raw_df, cleaning.clean(raw_df))) == [
        (1, 2),
        (1, 3),
        (2, 9),
        (3, 9),
    ]


def test_quarantine_contains_full_records_from_latest_run_only(spark, tmp_path):
    quarantine_rejects(raw_films(spark, make_raw_record(1, budget="0")), tmp_path)
    quarantined_df = quarantine_rejects(
        raw_films(spark, make_raw_record(2, budget=" n/a ", overview="All of it")),
        tmp_path,
    )
    assert rows(quarantined_df, "id", "budget", "overview", "stage") == [
        (2, " n/a ", "All of it", "null_required")
    ]
