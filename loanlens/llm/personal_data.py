"""Detect personally identifiable information (PII) in text using regular expressions.

A person's name is matched as a title or common given name followed by capitalised words. Each word of that name is
then matched throughout the same text, so detecting "Mary Smith" also detects a later "Smith".
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.llm.corpus import let

# Common given names in English, French, German, Spanish, Russian and Greek.
FEMALE_NAMES = """
    Alice Amanda Amelia Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily Emma Hannah Helen
    Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria Marie Mary María Monika Nancy
    Nathalie Olivia Patricia Sabine Sarah Sofía Sophie Susan Ursula
    Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Αικατερίνη Ελένη Μαρία Σοφία
""".split()
MALE_NAMES = """
    Alexander Andrew Anthony Antonio Bob Carlos Charles Christopher Daniel David Francisco François George Hans Jacques
    James Javier Jean John Joseph José Juan Jürgen Klaus Louis Luis Lukas Manuel Matthew Michael Michel Miguel Nicolas
    Paul Peter Philippe Pierre Richard Robert Stefan Thomas William Wolfgang
    Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей Γεώργιος Δημήτριος Ιωάννης Νίκος
""".split()
FEMALE_TITLES = (
    "Frau",
    "Madame",
    "Miss",
    "Mlle",
    "Mme",
    "Mrs",
    "Ms",
    "Señora",
    "Sra",
    "Srta",
)
MALE_TITLES = ("Herr", "Monsieur", "Mr", "Señor", "Sr")
TITLES = (*FEMALE_TITLES, *MALE_TITLES, "Dr", "Prof")
NAME_KINDS = ("female_name", "male_name", "surname")
# English street name suffixes.
STREET_SUFFIXES = (
    "Avenue",
    "Ave",
    "Boulevard",
    "Blvd",
    "Drive",
    "Lane",
    "Road",
    "Rd",
    "Street",
    "St",
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"[0-9A-Fa-f]{1,4}"
# The first matching pattern takes precedence. Card check digits are not validated, so mistyped numbers still match.
PII_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,255}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    "card": r"(?<!\d\.)\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:(?:\+\d{1,3}|1)[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6,12}(?!\.\d)"
    ),
    "birth_date": r"\d{4}-\d\d-\d\d|\d\d?[./-]\d\d?[./-]\d{4}",
    "street": rf"\d{{1,5}}(?: \p{{Lu}}\p{{Ll}}{{1,30}}+){{1,3}} (?:{'|'.join(STREET_SUFFIXES)})(?!\p{{L}})",
}
# Lookbehinds for formats that are only PII in a specific context.
_CONTEXT_PATTERNS = {
    "birth_date": r"(?<=\b(?i:born|born on|dob|date of birth|birth ?date|geboren am|née? le|nacid[oa] el):? )"
}
VENDOR_PREFIX = r"(?:AKIA|gh[pousr]_|sk-|xox[abps]-)"
# Secrets are matched by vendor prefix, as quoted hex strings, or by the name they are assigned to.
_SECRET_PATTERN = (
    rf"{VENDOR_PREFIX}[\w-]{{16,2000}}+"
    r"""|(?<=["'])[0-9A-Fa-f]{32,2000}+(?=["'])"""
    r"""|(?<=(?i:token|secret|password|[_-]key|apikey)["']? ?[:=] ?["']?)[\w/+-]{8,2000}+"""
)
_CONTEXTUAL_PII_PATTERNS = [
    f"{_CONTEXT_PATTERNS.get(kind, '')}(?:{pattern})"
    for kind, pattern in PII_PATTERNS.items()
]
# These character classes are tested against every character in the corpus. Listing their characters explicitly makes
# each test a single table lookup in Java, so matching is several times faster than with ranges and shorthands.
_ALPHANUMERIC = f"[{string.ascii_letters}{string.digits}]"
_UP_TO_DIGIT_OR_AT = rf"[^ \t\n\x0B\f\r{string.digits}@]{{0,256}}+[{string.digits}@]"
# The lookahead for a digit, @ or vendor prefix lets the regex skip ordinary words quickly.
_STRUCTURED_PII_PATTERN = (
    rf"(?<!{_ALPHANUMERIC})(?={_UP_TO_DIGIT_OR_AT}|{VENDOR_PREFIX})"
    rf"(?:{'|'.join([_SECRET_PATTERN, *_CONTEXTUAL_PII_PATTERNS])})(?!{_ALPHANUMERIC})"
)

_NAME_WORD_PATTERN = (
    r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+){0,2}+(?![\p{L}\p{N}])"
)
_FULL_NAME_PATTERN = (
    rf"(?=\p{{Lu}}\p{{Ll}}{{1,12}}+\.? \p{{Lu}})(?<![\p{{L}}\p{{N}}])(?:"
    rf"(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}{_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN}){{0,2}}"
    rf"|({'|'.join(FEMALE_NAMES + MALE_NAMES)})(?! \1\b)(?: \p{{Lu}}\.)?(?: {_NAME_WORD_PATTERN}){{1,2}})"
)


def detect_pii(text: Column) -> Column:
    """Return a struct of the PII ``mentions`` in a text, in order, and the ``name_pattern`` for :func:`mention_pattern`.

    Each mention holds the matched text (``written``), its PII type (``kind``) and a normalised ``value`` shared by all
    spellings of the same entity.
    """

    def detect_with_names(full_names: Column) -> Column:
        name_words = F.array_except(
            F.regexp_extract_all(full_names, F.lit(_NAME_WORD_PATTERN), 0),
            F.lit(list(TITLES)),
        )
        # Sort descending so that a compound name is tried before its prefix.
        alternation = F.concat_ws("|", F.sort_array(name_words, asc=False))
        name_regex = F.concat(
            F.lit(r"|(?<![\p{L}\p{N}])(?:"), alternation, F.lit(r")(?![\p{L}\p{N}])")
        )
        return let(
            F.when(F.size(name_words) > 0, name_regex).otherwise(""),
            lambda name_pattern: extract_mentions(full_names, name_pattern),
        )

    def extract_mentions(full_names: Column, name_pattern: Column) -> Column:
        matches = F.regexp_extract_all(text, mention_pattern(name_pattern), 0)
        mentions = F.transform(
            matches,
            lambda x: let(
                _classify_mention(x, full_names), lambda kind: _build_mention(x, kind)
            ),
        )
        return F.struct(mentions.alias("mentions"), name_pattern.alias("name_pattern"))

    return let(
        F.concat_ws(
            "\n",
            F.array_distinct(F.regexp_extract_all(text, F.lit(_FULL_NAME_PATTERN), 0)),
        ),
        detect_with_names,
    )


def mention_pattern(name_pattern: Column) -> Column:
    """Build the regular expression that matches all PII mentions in a text, given its ``name_pattern``."""
    return F.concat(F.lit(_STRUCTURED_PII_PATTERN), name_pattern)


def _classify_mention(matched_text: Column, full_names: Column) -> Column:
    def is_given_name(known_names: list[str], titles: Iterable[str]) -> Column:
        titled_name_pattern = F.concat(
            F.lit(rf"\b(?:{'|'.join(titles)})\.? "), matched_text, F.lit(" ")
        )
        return matched_text.rlike(f"^(?:{'|'.join(known_names)})$") | F.regexp_like(
            full_names, titled_name_pattern
        )

    name_kind = (
        F.when(is_given_name(FEMALE_NAMES, FEMALE_TITLES), "female_name")
        .when(is_given_name(MALE_NAMES, MALE_TITLES), "male_name")
        .otherwise("surname")
    )
    kind = F.when(matched_text.rlike(f"^{_NAME_WORD_PATTERN}$"), name_kind)
    for name, pattern in PII_PATTERNS.items():
        kind = kind.when(matched_text.rlike(f"^(?:{pattern})$"), name)
    return kind.otherwise("secret")


def _build_mention(matched_text: Column, kind: Column) -> Column:
    value = (
        F.when(
            kind.isin("card", "iban", "ssn", "phone"),
            F.lower(F.regexp_replace(matched_text, r"\W", "")),
        )
        .when(kind == "secret", matched_text)
        .when(kind == "birth_date", _to_iso_date(matched_text))
        .otherwise(F.lower(matched_text))
    )
    return F.struct(
        matched_text.alias("written"), kind.alias("kind"), value.alias("value")
    )


def _to_iso_date(date: Column) -> Column:
    """Convert a date to YYYY-MM-DD. Year-last dates are read day-first unless the second number exceeds 12."""
    padded = F.regexp_replace(date, r"\b(\d)\b", "0$1")
    year_first = F.regexp_replace(padded, r"^(\d\d)\D(\d\d)\D(\d{4})$", "$3-$2-$1")
    return F.regexp_replace(year_first, r"-(1[3-9]|[23]\d)-(\d\d)$", "-$2-$1")
