"""Command-line entry point for the end-to-end jobs.

Run ``python -m quarry <job> --help`` (or ``spark-submit`` with this module) for the
options of each job. Every job takes its input and output paths as arguments and
reads the shared checkpoint folder from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from quarry.session import build_session, ship_package


def _lsa(spark, a):
    from quarry.plans.lsa import lsa_concepts

    lsa_concepts(spark, a.folder, a.out, k=a.concepts, num_terms=a.terms, sample_fraction=a.sample, seed=a.seed, article_dir=a.article_dir, stop_word_file=a.stop_word_file).show(a.concepts, truncate=False)


def _cover(spark, a):
    from quarry.plans.cover import cover_type_training

    cover_type_training(spark, a.plots, a.out, seed=a.seed).orderBy("metric", "label").show(20, truncate=False)


def _pagerank(spark, a):
    from quarry.plans.graph import pagerank_export

    pagerank_export(spark, a.links, a.out, rounds=a.rounds, keep_all_nodes=a.keep_all_nodes)


def _install_ingest(spark, a):
    from quarry.plans.installs import INSTALL_LOG_SCHEMA, ingest_install_log

    raw = spark.read.schema(INSTALL_LOG_SCHEMA).parquet(a.log)
    ingest_install_log(spark, raw, a.table)


def _install_report(spark, a):
    from quarry.plans.installs import install_log_report, read_install_tsv

    install_log_report(spark, read_install_tsv(spark, a.log_dir), a.out, day=a.day, n=a.top).show()


def _recommend(spark, a):
    from quarry.plans.music import artist_recommendations

    artist_recommendations(spark, a.plays, a.names, a.aliases, a.out, n=a.top, rank=a.rank, iterations=a.iterations, reg_param=a.reg, alpha=a.alpha, text_files=a.text_files)


def _similar_artists(spark, a):
    from quarry.plans.music import similar_artists

    similar_artists(spark, a.plays, a.names, a.aliases, a.out, n=a.top, least_common=a.least_common)


def _word_count(spark, a):
    from quarry.plans.wordcount import word_count_job

    word_count_job(spark, a.input, a.out, keep_empty=a.keep_empty)


def _stream_word_count(spark, a):
    from quarry.streaming.wordcount import WordCountStream

    stream = WordCountStream(spark, a.inbox, a.out, a.checkpoint, batch_seconds=a.batch_seconds)
    stream.start(trigger_seconds=a.batch_seconds, available_now=a.available_now).awaitTermination()
    stream.finish()


def _stream_ingest(spark, a):
    from quarry.streaming.ingest import start_line_ingest

    start_line_ingest(spark, a.inbox, a.table, a.checkpoint, trigger_seconds=a.trigger_seconds, available_now=a.available_now).awaitTermination()


def _stream_sessions(spark, a):
    from quarry.streaming.sessions import start_device_sessions

    queries = start_device_sessions(spark, a.inbox, a.out, a.checkpoint, trigger_seconds=a.trigger_seconds, available_now=a.available_now)
    for query in queries:
        query.awaitTermination()


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="quarry", description=__doc__)
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("lsa", help="latent semantic analysis of an article corpus")
    s.add_argument("--folder", required=True, help="folder holding articles, lemma_forms and stop_words tables")
    s.add_argument("--out", required=True)
    s.add_argument("--concepts", type=int, default=10)
    s.add_argument("--terms", type=int, default=500)
    s.add_argument("--sample", type=float, default=None, help="keep a repeatable hash sample of the articles")
    s.add_argument("--seed", type=int, default=42)
    s.add_argument("--article-dir", help="folder with one text file for each article, instead of the articles table")
    s.add_argument("--stop-word-file", help="text file with one word for each line, instead of the stop_words table")
    s.set_defaults(run=_lsa)

    s = sub.add_parser("cover-type", help="fit and evaluate the cover-type tree and forest")
    s.add_argument("--plots", required=True, help="table of (plot_id, line)")
    s.add_argument("--out", required=True)
    s.add_argument("--seed", type=int, default=42)
    s.set_defaults(run=_cover)

    s = sub.add_parser("pagerank", help="PageRank over a link table, written as (node,rank) lines")
    s.add_argument("--links", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--rounds", type=int, default=10)
    s.add_argument("--keep-all-nodes", action="store_true")
    s.set_defaults(run=_pagerank)

    s = sub.add_parser("install-ingest", help="fold a raw install log into a table partitioned by day")
    s.add_argument("--log", required=True)
    s.add_argument("--table", required=True)
    s.set_defaults(run=_install_ingest)

    s = sub.add_parser("install-report", help="the five standard install-log answers for a day")
    s.add_argument("--log-dir", required=True, help="folder of tab-separated date, user, package lines")
    s.add_argument("--out", required=True)
    s.add_argument("--day", default="2026-03-16")
    s.add_argument("--top", type=int, default=1000)
    s.set_defaults(run=_install_report)

    s = sub.add_parser("recommend", help="implicit ALS recommendations from play counts")
    s.add_argument("--plays", required=True)
    s.add_argument("--names", required=True)
    s.add_argument("--aliases", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--top", type=int, default=5)
    s.add_argument("--rank", type=int, default=10)
    s.add_argument("--iterations", type=int, default=5)
    s.add_argument("--reg", type=float, default=0.01)
    s.add_argument("--alpha", type=float, default=1.0)
    s.add_argument("--text-files", action="store_true", help="the three inputs are plain text files")
    s.set_defaults(run=_recommend)

    s = sub.add_parser("similar-artists", help="the artists that share each artist's listeners most")
    s.add_argument("--plays", required=True)
    s.add_argument("--names", required=True)
    s.add_argument("--aliases", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--top", type=int, default=10)
    s.add_argument("--least-common", type=int, default=3, help="listeners that two artists must have in common")
    s.set_defaults(run=_similar_artists)

    s = sub.add_parser("word-count", help="count words of every file in a folder")
    s.add_argument("--input", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--keep-empty", action="store_true")
    s.set_defaults(run=_word_count)

    s = sub.add_parser("stream-word-count", help="per-batch word counts of files arriving in an inbox")
    s.add_argument("--inbox", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--batch-seconds", type=int, default=20)
    s.add_argument("--available-now", action="store_true", help="process what is there and stop")
    s.set_defaults(run=_stream_word_count)

    s = sub.add_parser("stream-ingest", help="land every line of arriving feed files exactly once")
    s.add_argument("--inbox", required=True)
    s.add_argument("--table", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--trigger-seconds", type=int, default=20)
    s.add_argument("--available-now", action="store_true")
    s.set_defaults(run=_stream_ingest)

    s = sub.add_parser("stream-sessions", help="keep each device's spells of activity while install logs arrive")
    s.add_argument("--inbox", required=True, help="folder of Parquet files with report_date, user_id, package, received_at")
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--trigger-seconds", type=int, default=60)
    s.add_argument("--available-now", action="store_true")
    s.set_defaults(run=_stream_sessions)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(f"quarry-{args.job}")
    ship_package(spark)
    args.run(spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
