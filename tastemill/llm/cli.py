"""The command line of the corpus operators. Each command reads one Parquet table and writes a new one."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm import (
    decontamination,
    html_extraction,
    licences,
    line_dedup,
    manifest,
    manifest_changes,
    packing,
    quality_classifier,
    quality_rules,
    respelling,
    sharding,
    simhash,
    spelling,
    toxicity,
    url_filter,
    url_model,
)
from tastemill.runtime import get_session, scratch_scope


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _parser().parse_args(argv)
    with scratch_scope():
        result = args.run((spark or get_session()).read.parquet(args.input), args)
        if args.run is shard:
            sharding.write_shards(result, args.output)
        elif args.run in (seal, learn_urls):
            result.write(args.output)
        else:
            result.write.parquet(args.output)


def learn_urls(examples: DataFrame, _: Namespace) -> url_model.UrlModel:
    """Fit the character models to a table of url and rejected, and keep them for later crawls."""
    return url_model.fit_url_model(examples)


def drop_blocked(pages: DataFrame, args: Namespace) -> DataFrame:
    """Keep the pages whose URL the rules allow, or else the character models."""
    spark = pages.sparkSession
    rules = (
        spark.read.parquet(args.rules) if args.rules else url_filter.url_rules(spark)
    )
    model = url_model.UrlModel.read(spark, args.model) if args.model else None
    if args.examples:
        model = url_model.fit_url_model(spark.read.parquet(args.examples))
    return url_filter.drop_blocked(pages, rules, model, args.threshold, args.url)


def extract(pages: DataFrame, args: Namespace) -> DataFrame:
    """Replace the html of each page by its main text."""
    weights = html_extraction.fit_token_weights(pages, args.label_column)
    return html_extraction.extract_main_text(
        pages, weights, text_column=args.text
    ).drop("html")


def judge_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Report how far each document is from its language, and whether the rules keep it."""
    return quality_rules.evaluate_quality(
        docs, language_column=args.language, **_columns(args)
    )


def classify_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Score each document by its text and its site."""
    levels = (
        quality_classifier.url_levels(args.url)
        if args.url
        else {name: F.col(name) for name in args.levels}
    )
    labels = docs.sparkSession.read.parquet(args.labels)
    return quality_classifier.classify_quality(docs, labels, levels, **_columns(args))


def scan_licences(docs: DataFrame, args: Namespace) -> DataFrame:
    """Report the licences that each document is or names."""
    return licences.scan_licences(
        docs, licences.known_licences(docs.sparkSession, args.known), **_columns(args)
    )


def drop_toxic(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that are not toxic."""
    labels = docs.sparkSession.read.parquet(args.labels) if args.labels else None
    return toxicity.drop_toxic(
        docs,
        toxicity.fit_toxicity(docs, labels, **_columns(args)),
        args.threshold,
        args.text,
    )


def drop_common_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove the lines that many documents share."""
    return line_dedup.drop_common_lines(docs, args.least_documents, **_columns(args))


def drop_near_duplicates(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, radius=args.radius, **_columns(args))


def decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that quote no benchmark item."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    return decontamination.drop_contaminated(
        docs, benchmark, decontamination.Search(args.window), args.text
    )


def pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    placed = packing.pack_documents(
        docs, args.tokenizer, args.capacity, args.end_id, **_columns(args)
    )
    return packing.assemble_sequences(placed, args.id)


def shard(docs: DataFrame, args: Namespace) -> DataFrame:
    """Shuffle the documents into folders of near-equal bytes."""
    return sharding.shard_documents(docs, args.shards, **_columns(args))


def group_spellings(docs: DataFrame, args: Namespace) -> DataFrame:
    """List the words, each with the more frequent spelling that is one edit away."""
    occurrences = spelling.word_occurrences(
        docs, args.letters, args.least_length, **_columns(args)
    )
    return spelling.group_variants(
        spelling.count_words(occurrences, args.least_length, args.least_count)
    )


def respell(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace each spelling variant by the root of its group."""
    return respelling.normalise_spelling(
        docs, docs.sparkSession.read.parquet(args.groups), args.letters, args.text
    )


def seal(docs: DataFrame, args: Namespace) -> manifest.Manifest:
    """Write a Merkle manifest, whose root commits to every row."""
    return manifest.build_manifest(
        docs, manifest.TreeShape(args.fields or docs.columns, args.id, args.group)
    )


def verify(docs: DataFrame, args: Namespace) -> DataFrame:
    """Report whether each row is as a manifest recorded it, with its proof."""
    return manifest.verify_documents(
        docs, manifest.Manifest.read(docs.sparkSession, args.manifest)
    )


def list_changes(docs: DataFrame, args: Namespace) -> DataFrame:
    """Report the ids whose rows were added, removed or changed since a manifest was written."""
    recorded = manifest.Manifest.read(docs.sparkSession, args.manifest)
    return manifest_changes.changed_rows(
        recorded, manifest.build_manifest(docs, recorded.shape)
    )


def _columns(args: Namespace) -> dict[str, str]:
    return {"id_column": args.id, "text_column": args.text}


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="python -m tastemill.llm",
        description="Prepare a text corpus for training.",
    )
    commands = parser.add_subparsers(title="commands", metavar="COMMAND", required=True)

    def command(run: Callable[[DataFrame, Namespace], object]) -> ArgumentParser:
        own = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        own.add_argument("input", help="a Parquet table")
        own.add_argument("output", help="a folder that does not exist yet")
        own.add_argument("--id", default="doc_id", metavar="COLUMN")
        own.add_argument("--text", default="text", metavar="COLUMN")
        own.set_defaults(run=run)
        return own

    command(learn_urls)

    own = command(drop_blocked)
    own.add_argument("--url", default="url", metavar="COLUMN")
    own.add_argument(
        "--rules",
        metavar="PARQUET",
        help="a rule such as example.org/ads/, and its verdict",
    )
    taught = own.add_mutually_exclusive_group()
    taught.add_argument(
        "--examples",
        metavar="PARQUET",
        help="url and rejected; by default the URLs that rules decide",
    )
    taught.add_argument("--model", metavar="FOLDER", help="what learn-urls wrote")
    own.add_argument("--threshold", type=float, default=url_filter.THRESHOLD)

    command(extract).add_argument(
        "--label-column", metavar="COLUMN", help="the known main text of some pages"
    )
    command(judge_quality).add_argument("--language", default="lang", metavar="COLUMN")

    own = command(classify_quality)
    own.add_argument(
        "--labels",
        required=True,
        metavar="PARQUET",
        help="ids and their quality, 0 or 1",
    )
    sites = own.add_mutually_exclusive_group(required=True)
    sites.add_argument("--url", metavar="COLUMN")
    sites.add_argument(
        "--levels",
        nargs="+",
        metavar="COLUMN",
        help="the site hierarchy, from the top down",
    )

    command(scan_licences).add_argument(
        "--known", metavar="FOLDER", help="more licences, as <SPDX id>.txt"
    )

    own = command(drop_toxic)
    own.add_argument(
        "--labels", metavar="PARQUET", help="ids and whether they are toxic, 0 or 1"
    )
    own.add_argument("--threshold", type=float, default=toxicity.THRESHOLD)

    command(drop_common_lines).add_argument(
        "--least-documents", type=int, default=line_dedup.MIN_DOCUMENTS
    )
    command(drop_near_duplicates).add_argument(
        "--radius", type=int, default=simhash.RADIUS, metavar="BITS"
    )

    own = command(decontaminate)
    own.add_argument(
        "--benchmark", required=True, metavar="PARQUET", help="item_id and text"
    )
    own.add_argument(
        "--window",
        type=int,
        default=decontamination.Search().window_words,
        metavar="WORDS",
    )

    own = command(pack)
    own.add_argument(
        "--tokenizer",
        required=True,
        metavar="JSON",
        help="a local file of the tokenizers library",
    )
    own.add_argument("--capacity", type=int, default=packing.CAPACITY, metavar="TOKENS")
    own.add_argument(
        "--end-id", type=int, default=0, help="the token that ends each document"
    )

    command(shard).add_argument("--shards", type=int, required=True)

    own = command(group_spellings)
    own.add_argument(
        "--letters",
        default=spelling.LETTERS,
        metavar="CLASS",
        help="a character class, as a pattern",
    )
    own.add_argument("--least-length", type=int, default=spelling.MIN_WORD_LENGTH)
    own.add_argument("--least-count", type=int, default=spelling.MIN_WORD_COUNT)

    own = command(respell)
    own.add_argument(
        "--groups",
        required=True,
        metavar="PARQUET",
        help="word and root, as group-spellings writes them",
    )
    own.add_argument(
        "--letters",
        default=spelling.LETTERS,
        metavar="CLASS",
        help="a character class, as a pattern",
    )

    own = command(seal)
    own.add_argument(
        "--group",
        default="lang",
        metavar="COLUMN",
        help="each of its values gets a subroot",
    )
    own.add_argument(
        "--fields",
        nargs="+",
        metavar="COLUMN",
        help="what a leaf covers; by default every column",
    )

    command(verify).add_argument("--manifest", required=True, metavar="FOLDER")
    command(list_changes).add_argument("--manifest", required=True, metavar="FOLDER")
    return parser
