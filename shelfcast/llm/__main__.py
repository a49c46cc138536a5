"""Run a corpus operator on the documents in a directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import fingerprints, mixing, queries
from shelfcast.llm.corpus import read_documents, read_labels
from shelfcast.llm.pii.redaction import redact_personal_data
from shelfcast.llm.quality import filter_quality
from shelfcast.llm.sharding import write_shards
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.llm.substrings import remove_repeated_passages
from shelfcast.llm.toxicity import fit_toxicity
from shelfcast.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected operator."""
    operators = {
        "quality": lambda: filter_quality(docs, read_labels(spark, args.input)),
        "near-dedup": lambda: drop_near_duplicates(docs),
        "substring-dedup": lambda: remove_repeated_passages(docs),
        "secrets": lambda: queries.get_secret_ledger(spark).redact(docs),
        "pii": lambda: redact_personal_data(docs, queries.fit_pii_model(docs)),
        "toxicity": lambda: fit_toxicity(docs, read_labels(spark, args.input)).score(
            docs
        ),
        "fingerprint": lambda: docs.select(
            "doc_id",
            fingerprints.fingerprint(fingerprints.build_sketch(F.col("text"))).alias(
                "cells"
            ),
        ),
        "mix": lambda: mixing.mix(
            docs, queries.build_mixture_plan(mixing.compute_document_sizes(docs))
        ),
        "encode": lambda: queries.encode_and_decode(spark, docs, args.tokenizer_dir),
    }
    parser = argparse.ArgumentParser(prog="shelfcast.llm", description=__doc__)
    parser.add_argument("operator", choices=[*operators, "shard"])
    parser.add_argument("--input", required=True, metavar="DIR")
    parser.add_argument(
        "--output", required=True, metavar="DIR", help="must not exist yet"
    )
    parser.add_argument("--shards", type=int, default=queries.N_SHARDS)
    parser.add_argument(
        "--tokenizer-dir", metavar="DIR", help="default: $TOKENIZER_DIR"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    docs = read_documents(spark, args.input)
    if args.operator == "shard":
        write_shards(docs, args.output, args.shards)
    else:
        operators[args.operator]().write.parquet(args.output)


if __name__ == "__main__":
    main()
