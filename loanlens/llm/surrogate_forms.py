"""Generate and format surrogates: synthetic names, addresses and numbers derived from a keyed hash of the entity."""

import hashlib
import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.llm.corpus import let
from loanlens.llm.personal_data import NAME_KINDS, VENDOR_PREFIX


class _Script(NamedTuple):
    """The letters and common name suffixes used to generate synthetic names in one script."""

    consonants: str
    vowels: str
    female_endings: str
    male_endings: str
    surname_endings: str
    female_surname_endings: str


_LATIN = _Script(
    "bcdfghklmnprstvz",
    "aeiou",
    "lia na ra ssa",
    "n rd ro s",
    "ford ley son ton",
    "ford ley son ton",
)
_OTHER_SCRIPTS = {
    "Cyrillic": _Script(
        "бвгдзклмнпрст", "аеиоу", "лия на ра", "мир н слав", "нин ров", "нина рова"
    ),
    "Greek": _Script(
        "βγδθκλμνπρστ", "αειου", "να νη ρία", "λος νος ρης", "δης πουλος", "δη πούλου"
    ),
}
# Female surnames in Cyrillic and Greek end in one of these letters.
_FEMALE_SURNAME_SUFFIX = "[аяυηή]$"
_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
# Entity kinds whose surrogates are synthetic names, which need not match the original length.
_SYNTHETIC_NAME_KINDS = (*NAME_KINDS, "street")

# After this many attempts a format is considered exhausted, and each retry appends one more digit.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8
# Maximum shift in years for a date of birth on the first attempt. Doubles after each collision.
_YEAR_JITTER = 5


def generate_surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """Generate a surrogate in the same normalized form as ``value``. Later attempts sample from a larger space."""

    def generate_from_seed(seed: Column) -> Column:
        scrambled = let(
            _scramble(value, seed),
            lambda chars: _restore_valid_format(kind, value, chars),
        )
        date = _generate_date(
            value, _YEAR_JITTER << min(attempt, _MAX_FORMAT_PRESERVING_ATTEMPTS), seed
        )
        formatted = (
            F.when(kind == "ipv4", _generate_ipv4(value, seed))
            .when(kind == "birth_date", date)
            .otherwise(scrambled)
        )
        extra_digits = (
            _random_index(seed, -1 - i, 10).cast("string")
            for i in range(attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS)
        )
        name = _generate_name(kind, value, 2 + attempt // 2, seed)
        name_or_address = let(
            name,
            lambda word: F.when(
                kind == "street", _generate_street_address(value, word, seed)
            ).otherwise(word),
        )
        return F.when(kind.isin(*_SYNTHETIC_NAME_KINDS), name_or_address).otherwise(
            F.concat(formatted, *extra_digits)
        )

    entity_hash = F.sha2(F.concat_ws(":", F.lit(str(attempt)), kind, value), 256)
    return let(
        F.sha2(
            F.concat(F.lit(hashlib.sha256(key.encode()).hexdigest()), entity_hash), 256
        ),
        generate_from_seed,
    )


def match_mention_format(
    mention_text: Column, kind: Column, surrogate: Column
) -> Column:
    """Apply a mention's separators and capitalization to a surrogate, appending any extra characters at the end."""

    def apply_format(surrogate_chars: Column) -> Column:
        def append_char(acc: Column, char: Column) -> Column:
            is_separator = ~char.rlike(_LETTER_OR_DIGIT)
            replacement = F.get(surrogate_chars, acc["used"])
            output_char = (
                F.when(is_separator, char)
                .when(char.rlike(r"\p{Lu}"), F.upper(replacement))
                .otherwise(replacement)
            )
            n_used = acc["used"] + (~is_separator).cast("int")
            return F.struct(
                F.concat_ws("", acc["text"], output_char).alias("text"),
                n_used.alias("used"),
            )

        def append_remaining(acc: Column) -> Column:
            return F.concat_ws(
                "",
                acc["text"],
                F.slice(surrogate_chars, acc["used"] + 1, F.size(surrogate_chars)),
            )

        initial_state = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
        return F.aggregate(
            F.split(mention_text, ""), initial_state, append_char, append_remaining
        )

    formatted = let(
        F.regexp_extract_all(surrogate, F.lit(_LETTER_OR_DIGIT), 0), apply_format
    )
    year_last = F.regexp_replace(surrogate, r"^(\d{4})-(\d\d)-(\d\d)", "$3-$2-$1")
    year_last = F.replace(
        year_last, F.lit("-"), F.regexp_extract(mention_text, r"\D", 0)
    )
    return (
        F.when(kind.isin(*_SYNTHETIC_NAME_KINDS), F.initcap(surrogate))
        .when((kind == "birth_date") & mention_text.rlike(r"\d{4}$"), year_last)
        .otherwise(formatted)
    )


def _random_index(
    seed: Column, position: Column | int, n_choices: Column | int
) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(position)), F.lit(n_choices)).cast("int")


def _random_char(alphabet: Column, seed: Column, position: Column | int) -> Column:
    return alphabet.substr(
        _random_index(seed, position, F.length(alphabet)) + 1, F.lit(1)
    )


def _dispatch_by_script(
    text: Column, build_expr: Callable[[_Script], Column]
) -> Column:
    non_latin_cases = (
        F.when(text.rlike(rf"^\p{{Is{name}}}"), build_expr(script))
        for name, script in _OTHER_SCRIPTS.items()
    )
    return F.coalesce(*non_latin_cases, build_expr(_LATIN))


def _generate_name(
    kind: Column, value: Column, n_syllables: int, seed: Column
) -> Column:
    def generate_for_script(script: _Script) -> Column:
        endings = (
            F.when(kind == "female_name", script.female_endings)
            .when(kind == "male_name", script.male_endings)
            .when(value.rlike(_FEMALE_SURNAME_SUFFIX), script.female_surname_endings)
            .otherwise(script.surname_endings)
        )
        alphabets = [script.consonants, script.vowels] * n_syllables
        stem = (
            _random_char(F.lit(alphabet), seed, position)
            for position, alphabet in enumerate(alphabets)
        )
        return F.concat(
            *stem,
            let(
                F.split(endings, " "),
                lambda suffixes: suffixes[_random_index(seed, -1, F.size(suffixes))],
            ),
        )

    return _dispatch_by_script(value, generate_for_script)


def _scramble(value: Column, seed: Column) -> Column:
    """Replace digits with random digits and letters with random letters of the same script.

    Hexadecimal values stay hexadecimal. Letters that are neither Cyrillic nor Greek are replaced with Latin letters.
    """

    def replace_char(char: Column, position: Column, is_hexadecimal: Column) -> Column:
        alphabet = (
            F.when(char.rlike(r"\p{N}"), string.digits)
            .when(~char.rlike(r"\p{L}"), char)
            .when(is_hexadecimal, "abcdef")
            .otherwise(
                _dispatch_by_script(
                    char, lambda script: F.lit(script.consonants + script.vowels)
                )
            )
        )
        return let(alphabet, lambda chars: _random_char(chars, seed, position))

    def replace_all(is_hexadecimal: Column) -> Column:
        return F.concat_ws(
            "",
            F.transform(
                F.split(value, ""),
                lambda char, i: replace_char(char, i, is_hexadecimal),
            ),
        )

    return let(value.rlike(r"^[\p{XDigit}:]+$"), replace_all)


def _restore_valid_format(kind: Column, value: Column, scrambled: Column) -> Column:
    """Restore the first card digit, country code, top-level domain or vendor prefix, and recompute check digits."""
    vendor_prefix = F.regexp_extract(value, f"^{VENDOR_PREFIX}", 0)
    return (
        F.when(
            kind == "card",
            _append_luhn_digit(
                F.concat(value.substr(1, 1), F.substr(scrambled, F.lit(3)))
            ),
        )
        .when(
            kind == "iban",
            _build_iban(value.substr(1, 2), F.substr(scrambled, F.lit(5))),
        )
        .when(
            kind == "email",
            F.concat(
                F.regexp_replace(scrambled, r"[^.]+$", ""),
                F.substring_index(value, ".", -1),
            ),
        )
        .otherwise(F.overlay(scrambled, vendor_prefix, 1))
    )


def _generate_ipv4(value: Column, seed: Column) -> Column:
    """Generate an IPv4 address with the same number of digits per octet as ``value``."""

    def replace_octet(octet: Column, position: Column) -> Column:
        min_value, n_choices = (
            F.element_at(F.lit(by_length), F.length(octet))
            for by_length in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + _random_index(seed, position, n_choices)).cast("string")

    return F.concat_ws(".", F.transform(F.split(value, r"\."), replace_octet))


def _generate_date(value: Column, year_jitter: int, seed: Column) -> Column:
    """Generate a date near the year of ``value``. The day is at most 12, so swapping day and month keeps it valid."""
    year = F.greatest(
        value.substr(1, 4).cast("int") - year_jitter, F.lit(1)
    ) + _random_index(seed, 0, 2 * year_jitter + 1)
    return F.format_string(
        "%04d-%02d-%02d",
        F.least(year, F.lit(9999)),
        1 + _random_index(seed, 1, 12),
        1 + _random_index(seed, 2, 12),
    )


def _generate_street_address(
    value: Column, street_name: Column, seed: Column
) -> Column:
    """Generate an address on ``street_name``, preserving the house number length and street type of ``value``."""
    min_number = F.pow(10, F.length(F.substring_index(value, " ", 1)) - 1).cast("int")
    return F.concat_ws(
        " ",
        min_number + _random_index(seed, -2, 9 * min_number),
        street_name,
        F.substring_index(value, " ", -1),
    )


def _append_luhn_digit(digits: Column) -> Column:
    def compute_term(digit: Column, index_from_right: Column) -> Column:
        return (
            F.when(
                index_from_right % 2 == 0,
                F.translate(digit, "0123456789", "0246813579"),
            )
            .otherwise(digit)
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), compute_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(digits, F.pmod(-checksum, F.lit(10)).cast("string"))


def _build_iban(country_code: Column, account: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    remainder = F.aggregate(
        F.split(F.concat(account, country_code, F.lit("00")), ""),
        F.lit(0),
        update_mod97,
    )
    return F.concat(
        country_code, F.lpad((98 - remainder).cast("string"), 2, "0"), account
    )
