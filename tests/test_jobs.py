"""Test jobs end to end on raw source files, checking results, output files and logs."""

import ast
from pathlib import Path

import pytest

from tallyforge import cli
from tallyforge.jobs import flights, ingest, rulings, social, taxi, wiki
from tallyforge.operators.activity import activity_correlation
from tallyforge.operators.ranking import group_size_stats, group_sizes
from tallyforge.plans import corpus_sql, flights_sql, social_sql, taxi_sql, wiki_sql
from tallyforge.plans.catalog import get_named_queries
from tallyforge.sources.local import create_local_df
from tallyforge.sources.social import read_network
from tallyforge.sources.stored_table import StoredTable
from tallyforge.sources.tables import read_table, table_path
from tests import delivered_files as files
from tests.support import assert_matches_sql, run_sql, write_tables


def read_saved_pairs(folder):
    return [ast.literal_eval(line) for line in files.read_report_lines(folder)]


def without_line_numbers(sql):
    return f"SELECT * EXCLUDE (line_no) FROM ({sql})"


@pytest.mark.parametrize("header", [False, True])
def test_rankings_are_saved_in_order(spark, tiny_dir, tmp_path, header):
    folders = {name: str(tmp_path / name) for name in ("taxis", "drivers")}
    path = files.trip_file(tmp_path, tiny_dir, header)
    rankings = taxi.rank_taxis_and_drivers(spark, path, *folders.values())
    assert_matches_sql(rankings, taxi_sql.TAXI_RANKINGS_JOB, tiny_dir)
    for name, folder in folders.items():
        ranking = (
            rankings.filter(rankings.ranking == name)
            .orderBy("rank")
            .select("code", "score")
        )
        assert read_saved_pairs(folder) == ranking.collect()
    assert all(
        isinstance(n_trips, int) for _, n_trips in read_saved_pairs(folders["taxis"])
    )


def test_fare_coefficients_are_saved_one_per_line(spark, tiny_dir, empty_dir, tmp_path):
    fit = taxi.fit_fare_line(
        spark, files.trip_file(tmp_path, tiny_dir), str(tmp_path / "line")
    )
    assert_matches_sql(fit, taxi_sql.TAXI_FARE_OLS_JOB, tiny_dir)
    assert (
        tuple(map(float, files.read_report_lines(tmp_path / "line"))) == fit.first()[1:]
    )
    taxi.fit_fare_line(
        spark, table_path(empty_dir, "taxi_trips"), str(tmp_path / "none")
    )
    assert files.read_report_lines(tmp_path / "none") == ["null", "null"]


@pytest.mark.parametrize(
    ("job", "deliver", "sql"),
    [
        (taxi.descend_to_fare_line, files.trip_file, taxi_sql.TAXI_FARE_DESCENT_JOB),
        (
            taxi.descend_to_total_paid,
            files.trip_file,
            taxi_sql.TAXI_TOTAL_BOLD_DRIVER_JOB,
        ),
        (
            flights.find_long_haul_airlines,
            files.flight_file,
            flights_sql.TOP_LONG_HAUL_AIRLINES,
        ),
        (
            flights.find_worst_delays,
            files.flight_file,
            flights_sql.TOP_AIRLINE_DAY_DELAYS,
        ),
        (
            flights.find_cancellation_days,
            files.flight_file,
            flights_sql.TOP_CANCELLATION_DAYS,
        ),
        (flights.find_one_stop_routes, files.flight_file, flights_sql.ONE_STOP_ROUTES),
        (
            social.report_on_network,
            files.social_files,
            social_sql.SOCIAL_NETWORK_REPORT,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_jobs_match_sql_on_raw_source_files(
    spark, tiny_dir, tmp_path, job, deliver, sql
):
    assert_matches_sql(job(spark, deliver(tmp_path, tiny_dir)), sql, tiny_dir)


def test_word_lookup_reads_text_file(spark, tiny_dir, tmp_path):
    train_path, _ = files.write_corpus_files(tmp_path, tiny_dir)
    positions = rulings.look_up_words(spark, train_path)
    assert_matches_sql(positions, corpus_sql.CORPUS_DICTIONARY_JOB, tiny_dir)


def test_category_prediction_saves_results_and_logs_index_stats(
    spark, tiny_dir, tmp_path, reported
):
    pages, links = files.write_wiki_files(tmp_path, tiny_dir)
    folders = [str(tmp_path / f"text-{number}") for number in (1, 2, 3)]
    votes = wiki.predict_text_categories(spark, pages, links, folders)
    assert_matches_sql(votes, wiki_sql.WIKI_CATEGORY_PREDICTION_JOB, tiny_dir)
    for query_id, folder in enumerate(folders, start=1):
        expected = [
            row[2:] for row in sorted(votes.collect()) if row.query_id == query_id
        ]
        assert read_saved_pairs(folder) == expected

    vocabulary = (
        run_sql(wiki_sql.BUILD_VOCABULARY, tiny_dir).order("term_index").fetchall()
    )
    assert reported.messages == [
        f"documents: {len(run_sql(wiki_sql.WIKI_PAGES_INGEST, tiny_dir))}",
        f"most frequent terms: {[(term, n) for term, _, n in vocabulary[:10]]}",
        f"last vocabulary entries: {[(term, index) for term, index, _ in vocabulary[-20:]]}",
    ]


def test_category_prediction_requires_one_output_folder_per_text(spark):
    with pytest.raises(ValueError, match="as many folders"):
        wiki.predict_text_categories(spark, "pages", "links", ["only one"])


def test_category_statistics_are_exact_except_for_median(spark, small_dir, tmp_path):
    summary = wiki.summarize_categories(
        spark, files.write_wiki_files(tmp_path, small_dir)[1]
    )
    assert_matches_sql(
        summary.select(summary.columns[:3]), wiki_sql.TOP_CATEGORIES, small_dir
    )
    ((*stats, median),) = {row[3:] for row in summary.collect()}
    (exact,) = run_sql(wiki_sql.GROUP_SIZE_STATS, small_dir).fetchall()
    assert stats == pytest.approx(exact[1:4])
    links = run_sql(wiki_sql.CATEGORY_LINKS_INGEST, small_dir)
    sizes = sorted(n for (n,) in links.aggregate("count(*)", "doc_id").fetchall())
    assert median in sizes[int(0.48 * len(sizes)) : int(0.52 * len(sizes))]


def test_group_size_stats_returns_lower_median(spark):
    keys = create_local_df(spark, zip("a" + "b" * 2 + "c" * 3 + "d" * 10), "key string")
    assert group_size_stats(group_sizes(keys, "key")).first().median == 2


def test_correlation_can_include_people_who_only_post_or_only_like(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        post_creators=[(10, 1)],
        person_likes=[(2, 10)],
        **dict.fromkeys(["comment_creators", "comment_replies", "person_knows"], ()),
    )
    network = read_network(spark, folder)
    assert tuple(activity_correlation(network).first()) == (0, None)
    assert tuple(activity_correlation(network, fill_zero=True).first()) == (2, -1.0)


def test_accepted_and_quarantined_counts_reconcile_after_rerun(
    spark, awkward_dir, tmp_path
):
    folders = str(tmp_path / "accepted"), str(tmp_path / "quarantine")
    for _ in range(2):
        accepted = ingest.ingest_trips(
            spark, table_path(awkward_dir, "taxi_trips"), *folders
        )
    raw = read_table(spark, awkward_dir, "taxi_trips")
    quarantined = StoredTable(spark, folders[1]).read()
    assert accepted.count() + quarantined.count() == raw.count()
    assert quarantined.exceptAll(raw).isEmpty()


def test_text_file_ingestion_matches_reference_sql(spark, tiny_dir, tmp_path):
    pages, links = files.write_wiki_files(tmp_path, tiny_dir)
    corpus = files.write_corpus_files(tmp_path, tiny_dir)
    for job, paths, sql in [
        (ingest.ingest_pages, [pages], wiki_sql.WIKI_PAGES_INGEST),
        (ingest.ingest_links, [links], wiki_sql.CATEGORY_LINKS_INGEST),
        (ingest.ingest_corpus, corpus, corpus_sql.LABELLED_CORPUS_INGEST),
    ]:
        ingested = job(spark, *paths, str(tmp_path / job.__name__))
        assert_matches_sql(
            ingested.drop("line_no"), without_line_numbers(sql), tiny_dir
        )
        assert (
            ingested.select("line_no").dropna().distinct().count() == ingested.count()
        )


def test_malformed_csv_lines_are_quarantined_unchanged(spark, tmp_path):
    valid_line = "T1,D1,2013-01-01 00:00:00,,120,0.44,0,0,0,0,CSH,4,0,0.5,0,0,4.50"
    # Synthetic malformed lines: too few fields, too many fields, and an invalid timestamp and fare.
    malformed_lines = [
        "T2,D2",
        valid_line + ",extra",
        valid_line.replace("2013", "year").replace("CSH,4", "CSH,N/A"),
    ]
    (tmp_path / "trips.csv").write_text("\n".join([valid_line, *malformed_lines]))
    folders = str(tmp_path / "accepted"), str(tmp_path / "quarantine")
    assert (
        ingest.ingest_trips(spark, str(tmp_path / "trips.csv"), *folders).count() == 1
    )
    quarantined = StoredTable(spark, folders[1]).read().collect()
    assert sorted(row.raw_line for row in quarantined) == sorted(malformed_lines)


def test_downstream_jobs_read_ingested_tables(spark, awkward_dir, tmp_path):
    names = ("taxi_trips", "wiki_lines", "category_lines", "corpus_lines")
    raw_trips, raw_pages, raw_links, raw_corpus = (
        table_path(awkward_dir, name) for name in names
    )
    trips, pages, links, corpus = (str(tmp_path / name) for name in names)
    ingest.ingest_trips(spark, raw_trips, trips, str(tmp_path / "quarantine"))
    ingest.ingest_pages(spark, raw_pages, pages)
    ingest.ingest_links(spark, raw_links, links)
    ingest.ingest_corpus(spark, raw_corpus, raw_corpus, corpus)

    outputs = [str(tmp_path / f"text-{number}") for number in (1, 2, 3)]
    votes = wiki.predict_text_categories(spark, pages, links, outputs)
    training_log = taxi.descend_to_total_paid(spark, trips)
    words = rulings.look_up_words(spark, corpus)
    assert_matches_sql(votes, wiki_sql.WIKI_CATEGORY_PREDICTION_JOB, awkward_dir)
    assert_matches_sql(training_log, taxi_sql.TAXI_TOTAL_BOLD_DRIVER_JOB, awkward_dir)
    assert_matches_sql(words, corpus_sql.CORPUS_DICTIONARY_JOB, awkward_dir)


def test_cli_passes_paths_and_options(spark, tiny_dir, tmp_path, capsys):
    path = files.trip_file(tmp_path, tiny_dir)
    cli.main(
        ["taxi-rankings", path, str(tmp_path / "a"), str(tmp_path / "b"), "--k", "2"]
    )
    assert len(read_saved_pairs(tmp_path / "b")) == 2
    assert "drivers" in capsys.readouterr().out


def test_cli_infers_option_types_from_job_parameters():
    parse = cli.build_parser().parse_args
    args = parse(
        ["train-classifier", "in", "out", "--penalty", "0", "--iterations", "3"]
    )
    assert (args.penalty, args.learning_rate, args.iterations) == (0.0, None, 3)
    assert parse(["look-up-words", "in", "--words", "a", "b"]).words == ["a", "b"]
    assert (
        parse(["follow-flights", "in", "out", "--every", "1 minute"]).every
        == "1 minute"
    )


def test_cli_lists_and_saves_named_queries(spark, tiny_dir, tmp_path, capsys):
    cli.main(["list-queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_named_queries())
    cli.main(["--save", str(tmp_path / "out"), "query", "top_categories", tiny_dir])
    assert Path(tmp_path, "out", "_SUCCESS").exists()
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", tiny_dir])
