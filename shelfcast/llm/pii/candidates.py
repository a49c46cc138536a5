"""Generate candidate PII spans and the features used to classify them."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm.arrays import let, struct_of
from shelfcast.llm.pii.detectors import DIGIT, Detector, extract_digits, passes_luhn

_AT_PATTERN = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot |\.)"

CANDIDATE_DETECTORS = (
    Detector(
        "mailbox",
        rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_AT_PATTERN}[\w-]{{1,63}}+(?:{_DOT_PATTERN}[A-Za-z][\w-]{{1,62}}+){{1,4}}",
        r"[\[( ](?:at[\])]|at [\w-]{1,63}+\.[A-Za-z]|dot[\]) ]|@ )",
    ),
    Detector(
        "netaddress", r"(?<![\w:])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4}", ":"
    ),
    Detector("cardlike", r"(?<![0-9])[0-9](?:[ .-]?[0-9]){12,18}(?![0-9])", DIGIT),
    Detector(
        "phonelike", r"(?<![0-9])[+(0-9](?:[ ()./-]{0,2}[0-9]){6,15}(?!\.?[0-9])", DIGIT
    ),
    Detector("ssn", r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}", DIGIT),
    Detector("iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?", DIGIT),
    Detector("birthdate", r"[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}", DIGIT),
)

# Keywords in the preceding context that indicate a span's type.
CONTEXT_KEYWORDS = {
    "mail": "mail|contact|write|reach",
    "network": "ip|ipv6|address|host|client|login",
    "payment": "card|visa|amex|credit|debit|paid|iban|account|bank|transfer",
    "telephone": "tel|phone|telephone|mobile|cell|call|fax|dial",
    "identity": "ssn|social|security|taxpayer",
    "birth": "born|birth|birthday|dob",
    "impersonal": (
        "order|invoice|tracking|isbn|sku|part|serial|version|build|ticket|total|timestamp"
    ),
}
_UNITS_PATTERN = "kg|km|ms|mb|gb|bytes|units|usd|eur|people"


def features(candidate: Column) -> dict[str, Column]:
    """Return a candidate's model features, keyed by name."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    count_patterns = {
        "digits": "[0-9]",
        "letters": "[A-Za-z]",
        "spaces": " ",
        "dots": r"\.",
        "dashes": "-",
        "slashes": "/",
        "colons": ":",
        "brackets": r"[\[\]()]",
    }
    feature_columns = {
        **{f"is_{d.kind}": candidate["kind"] == d.kind for d in CANDIDATE_DETECTORS},
        **{
            f"n_{name}": F.regexp_count(value, F.lit(pattern))
            for name, pattern in count_patterns.items()
        },
        "first_digit": F.ascii(extract_digits(value)),
        "first_group": F.length(F.regexp_extract(value, "[0-9]+", 0)),
        "last_group": F.length(F.regexp_extract(value, "[0-9]+$", 0)),
        "has_plus": value.startswith("+"),
        "has_gap": value.contains("::"),
        "is_spelled": value.rlike(r"\bdot\b|@"),
        "passes_luhn": passes_luhn(value),
        "is_in_word": before.rlike(r"\w\z") | after.rlike(r"^\w"),
        "follows_number": before.rlike(r"[0-9][ .:-]\z"),
        "precedes_number": after.rlike("^[ .:-][0-9]"),
        "has_unit": after.rlike(rf"(?i)^ ?(?:%|(?:{_UNITS_PATTERN})\b)"),
        **{
            f"cue_{name}": before.rlike(rf"(?i)\b(?:{keywords})\b")
            for name, keywords in CONTEXT_KEYWORDS.items()
        },
    }
    return {name: feature.cast("double") for name, feature in feature_columns.items()}


def run_detectors(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return all detector matches tagged with `kind`, evaluating each distinct prefilter once."""
    prefilters = list(dict.fromkeys(detector.clue for detector in detectors))

    def tag_with_kind(kind: str) -> Callable[[Column], Column]:
        return lambda match: match.withField("kind", F.lit(kind))

    def search(prefilter_results: Column) -> Column:
        matches = [
            F.transform(
                d.find(text, prefilter_results[prefilters.index(d.clue)]),
                tag_with_kind(d.kind),
            )
            for d in detectors
        ]
        return F.concat(*matches)

    return let(F.array(*map(text.rlike, prefilters)), search)


def generate_candidates(text: Column) -> Column:
    """Return a text's candidate spans, each with `start`, `end`, `kind` and a `features` struct."""
    return F.transform(
        run_detectors(text, CANDIDATE_DETECTORS),
        lambda match: struct_of(
            start=match["start"],
            end=match["end"],
            kind=match["kind"],
            features=struct_of(**features(match)),
        ),
    )
