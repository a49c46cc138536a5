"""Annotated snippets for bootstrapping a PII model without hand-labelled data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.arrays import struct_of
from shelfcast.llm.pii.candidates import run_detectors
from shelfcast.llm.pii.detectors import DETECTORS
from shelfcast.sources.scratch import materialize

# Maps a strict detector's kind to the candidate kind that matches looser formats of the same data.
_CANDIDATE_KIND_MAP = {"card": "cardlike", "phone": "phonelike"}

# The characters that each wildcard in a format can expand to.
_TEMPLATE_ALPHABETS = {
    "#": "0123456789",
    "%": "23456789",
    "^": "0123456789abcdef",
    "~": "aeilmnorstu",
}
_NEUTRAL_CONTEXTS = "|and |see |it was "
_BUSINESS_CONTEXTS = "order |invoice no. |tracking |serial |part |ticket |sku "

# Each template is (kind, formats, left contexts). A kind of None marks a non-PII hard negative.
_TEMPLATES = (
    (
        "mailbox",
        "~~~~ [at] ~~~~~ [dot] com|~~~.~~~~(at)~~~~.org|~~~## at ~~~~ dot net|~~~~ @ ~~~~.de",
        f"mail |contact |write to |{_NEUTRAL_CONTEXTS}",
    ),
    (
        None,
        "~~~~~ at ~~~~~.com|~~~ at ~~~~.~~~.org",
        f"docs (at) |the dot |{_NEUTRAL_CONTEXTS}",
    ),
    (
        "netaddress",
        "2001:^^^:^^^^:^:^^^:^^^^:^^:^^^^|2a0#:^^^^::^^^^|fe80::^^^:^^^^:^^^^:^^^^",
        f"ip |client |login from |{_NEUTRAL_CONTEXTS}",
    ),
    (
        None,
        "1#:##:##|#:##:##|#:#:#|##:##:##:##|~~~::^^~~",
        f"at |time |{_NEUTRAL_CONTEXTS}",
    ),
    (
        "cardlike",
        "################|#### #### #### ####|####-####-####-####|3### ###### #####",
        f"card |visa |paid with |{_NEUTRAL_CONTEXTS}",
    ),
    ("cardlike", "################", "12:30:45.6789 |box 1234 |lot 7-77777 "),
    ("cardlike", "3##############|4############", "card |amex |credit card number "),
    (
        None,
        "################|####-####-####-####|##################|###-#######-#######",
        _BUSINESS_CONTEXTS,
    ),
    (
        None,
        "1############|978-#-###-#####-#|20############|0.##############",
        f"isbn |{_NEUTRAL_CONTEXTS}",
    ),
    (
        "phonelike",
        "(%##) %##-####|%##-%##-####|%##.%##.####|0%# #### ####|0% ## ## ## ##|+## ### #######",
        f"call |tel. |phone: |{_NEUTRAL_CONTEXTS}",
    ),
    (
        "phonelike",
        "%#########|0%########|%##-####|0%##/######",
        "call |tel. |mobile |fax ",
    ),
    (
        None,
        "%##-%##-####|%#########|###-##-####|#########|%##-####",
        _BUSINESS_CONTEXTS,
    ),
    (
        None,
        "#######|########|#########|##########|19##-20##|## ### ###|#####.##|#.######|(19##-20##)"
        "|## ## ## ##|#.##.####.###|###.###.###.###|##.###.##.###",
        _NEUTRAL_CONTEXTS,
    ),
    (
        None,
        "^^a########^^^^^^b^^|c^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^|~################~"
        "|XKAB##CD######EF##|#########~~|~~###-###-####",
        _NEUTRAL_CONTEXTS,
    ),
    ("ssn", "###-##-####", f"ssn |social security no. |{_NEUTRAL_CONTEXTS}"),
    ("ssn", "#########|### ## ####", "ssn |social security no. |taxpayer id "),
    (
        "iban",
        "DE## #### #### #### #### ##|FR#########################|GB## BANK #### #### #### ##"
        "|NL##BANK##########",
        f"iban |account |transfer to |{_NEUTRAL_CONTEXTS}",
    ),
    (None, "RX##########|AB## #### ####|ZT##############", _BUSINESS_CONTEXTS),
    (
        "birthdate",
        "19##-0%-1#|1#.0%.19##|%/2#/19##|0%/1#/##",
        "born |born on |date of birth: |DOB ",
    ),
    (
        None,
        "20##-0%-1#|19##-0%-2#|1#.0%.20##|%/2#/20##|#.##.##",
        f"on |due |version |{_NEUTRAL_CONTEXTS}",
    ),
)
_PREFIXES = "|Note: |Thanks. |as agreed,\n"
_SUFFIXES = "|.|, thanks| and so on|!\nNext| (home)"


def generate_synthetic_annotations(
    spark: SparkSession, n_examples: int = 12_000, seed: int = 42
) -> DataFrame:
    """Generate short texts with one synthetic value each, labelled in `spans` if it is PII."""

    def random_choice(choices: Column, *salts: Column) -> Column:
        hash_value = F.xxhash64(F.lit(seed), F.col("id"), *salts)
        return choices[F.pmod(hash_value, F.size(choices)).cast("int")]

    def random_option(options: Column, salt: str) -> Column:
        return random_choice(F.split(options, r"\|"), F.lit(salt))

    def expand_wildcard(symbol: Column, index: Column) -> Column:
        alphabets = F.create_map(
            *(F.lit(part) for pair in _TEMPLATE_ALPHABETS.items() for part in pair)
        )
        return random_choice(
            F.split(F.coalesce(F.try_element_at(alphabets, symbol), symbol), ""), index
        )

    templates = [
        struct_of(
            kind=F.lit(kind).cast("string"),
            formats=F.lit(formats),
            leads=F.lit(contexts),
        )
        for kind, formats, contexts in _TEMPLATES
    ]
    sampled = spark.range(n_examples).select(
        "id", random_choice(F.array(*templates)).alias("pattern")
    )
    value = F.transform(
        F.split(random_option(F.col("pattern.formats"), "format"), ""), expand_wildcard
    )
    prefix = F.concat(
        random_option(F.lit(_PREFIXES), "opening"),
        random_option(F.col("pattern.leads"), "lead"),
    )
    parts = sampled.select(
        "id",
        "pattern.kind",
        prefix.alias("lead"),
        F.array_join(value, "").alias("value"),
    )
    return _build_annotations(parts, random_option(F.lit(_SUFFIXES), "ending"))


def extract_verified_annotations(docs: DataFrame) -> DataFrame:
    """Extract the distinct snippets around strict detector matches in a corpus.

    The snippets capture real-world formats and contexts. Cards and phone numbers are positive
    examples of their candidate kinds, while addresses serve as negative examples.
    """
    matches = docs.select(F.inline_outer(run_detectors(F.col("text"), DETECTORS)))
    candidate_kinds = [
        F.when(F.col("kind") == strict, kind)
        for strict, kind in _CANDIDATE_KIND_MAP.items()
    ]
    parts = matches.filter(F.isnotnull("value")).select(
        F.coalesce(*candidate_kinds).alias("kind"),
        # Nearby numbers are unlabelled, so trim the context to exclude them.
        F.regexp_extract("before", r"[^0-9]*\z", 0).alias("lead"),
        "value",
        "after",
    )
    return _build_annotations(
        parts, F.regexp_extract("after", "^[^0-9]*", 0)
    ).distinct()


def build_seed_annotations(docs: DataFrame) -> DataFrame:
    """Combine verified and synthetic annotations, adding a sample `weight` to each.

    Only the synthetic examples cover hard negatives and the remaining kinds, so their weight
    scales with the number of verified examples, which would otherwise dominate training.
    """
    verified = materialize(extract_verified_annotations(docs))
    synthetic = generate_synthetic_annotations(docs.sparkSession)
    weight = 1 + verified.count() // synthetic.count()
    return verified.withColumn("weight", F.lit(1)).unionByName(
        synthetic.withColumn("weight", F.lit(weight))
    )


def _build_annotations(parts: DataFrame, suffix: Column) -> DataFrame:
    start = F.length("lead")
    span = struct_of(start=start, end=start + F.length("value"), kind=F.col("kind"))
    return parts.select(
        F.concat("lead", "value", suffix).alias("text"),
        F.array_compact(F.array(F.when(F.col("kind").isNotNull(), span))).alias(
            "spans"
        ),
    )
