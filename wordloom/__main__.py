"""Command line: ``python -m wordloom <command> ...``

    wordcount  <input>... <output>
    tf         <input>... <output>
    index      <input>... <weights-output> <index-output> [--real] [--n-docs N]
    search     <index> <output> <word>...

Run it with ``spark-submit`` on a cluster, or directly for a local session.
"""

from __future__ import annotations

import argparse
import sys

from wordloom.plans import commands
from wordloom.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wordloom")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("wordcount", help="count terms per document")
    p.add_argument("paths", nargs="+")
    p = sub.add_parser("tf", help="log-scaled term frequency per document")
    p.add_argument("paths", nargs="+")
    p = sub.add_parser("index", help="store weights and the TF-IDF index")
    p.add_argument("paths", nargs="+")
    p.add_argument("--real", action="store_true", help="real instead of integer division in IDF")
    p.add_argument("--n-docs", type=int, default=None, help="corpus size to use for IDF")
    p = sub.add_parser("search", help="score documents of a stored index")
    p.add_argument("index")
    p.add_argument("output")
    p.add_argument("words", nargs="+")
    p.add_argument("--also", action="append", default=[], metavar="INDEX", help="another index to search with it")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"wordloom-{args.command}")
    if args.command == "wordcount":
        *inputs, out = args.paths
        commands.word_count(spark, inputs, out)
    elif args.command == "tf":
        *inputs, out = args.paths
        commands.term_frequency(spark, inputs, out)
    elif args.command == "index":
        *inputs, weights_out, index_out = args.paths
        commands.build_index(
            spark, inputs, weights_out, index_out, "real" if args.real else "floor", args.n_docs
        )
    else:
        commands.search(spark, [args.index, *args.also], args.output, args.words)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
