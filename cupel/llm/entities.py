"""PII entity types: detection patterns, normalisation and format-preserving surrogate generation."""

import hmac
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    concat,
    conv,
    element_at,
    get,
    initcap,
    left,
    lit,
    lower,
    lpad,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    reverse,
    sequence,
    size,
    split,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from cupel.llm.expressions import collection_literal, interleave, let, total
from cupel.llm.names import (
    CHARACTER_CLASSES,
    FUNCTION_WORDS,
    GENDERED_SUFFIXES,
    GIVEN_NAMES,
    PARTICLES,
    STREET_WORDS,
    TITLES,
)

GIVEN_NAME = "given_name"


def _regex_alternation(*word_lists: Iterable[str]) -> str:
    return "(?:" + "|".join(word for words in word_lists for word in words) + ")"


# Letters of the Latin, Greek and Cyrillic scripts, and digits.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΆ-ӿ"
_ALPHANUMERIC = _LETTERS + "0-9"
_WORD_START = f"(?<![{_ALPHANUMERIC}])"
_WORD_END = f"(?![{_ALPHANUMERIC}])"
_NUMBER_START = r"(?<!\d\.)"
_NUMBER_END = _WORD_END + r"(?!\.\d)"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_EMAIL = rf"[{_ALPHANUMERIC}][{_ALPHANUMERIC}._%+-]{{0,255}}+@(?:[{_ALPHANUMERIC}-]++\.){{1,16}}[{_LETTERS}]{{2,}}+"
_IBAN = r"[A-Z]{2}\d\d(?: ?[A-Z]{4})?(?: ?\d{4}){2,7}(?: ?\d{1,3})?" + _WORD_END
_HEX_GROUP = "[0-9A-Fa-f]{1,4}+"
# Match only global, private and link-local addresses to avoid false positives on times and scoped names in code.
_IPV6 = (
    r"(?=(?i:[23][0-9a-f]{3}|f[cd][0-9a-f]{2}|fe80):)(?!(?:\w{0,4}:){8}\w)"
    rf"{_HEX_GROUP}(?:(?::{_HEX_GROUP}){{7}}|(?::{_HEX_GROUP}){{0,5}}:(?::{_HEX_GROUP}){{1,6}}){_NUMBER_END}"
)
_NUMBERS = {
    "ipv4": rf"(?:{_OCTET}\.){{3}}{_OCTET}",
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ -]?\d){6,12}"
    ),
    "card": r"\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "national_id": r"\d{3}-\d\d-\d{4}",
}
# Country calling codes are prefix-free: 1 and 7 have one digit, those listed have two, and all others have three.
_COUNTRY_CODE = r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|1(?=(?:\D*\d){10}))"

_GIVEN_NAME_PATTERN = _regex_alternation(*GIVEN_NAMES.values())
_PARTICLES = f"(?:{_regex_alternation(PARTICLES)} ){{0,2}}(?:[dl]['’])?"
_NO_FUNCTION_WORD = f"(?!{_regex_alternation(FUNCTION_WORDS, TITLES)}{_WORD_END})"
_CAPITALISED = (
    r"(?=\p{Lu})"
    + _NO_FUNCTION_WORD
    + r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}++"
    + _WORD_END
)
_PERSON = (
    rf"(?=\p{{Lu}}){_WORD_START}(?:(?:{_regex_alternation(TITLES)}\.? ){{1,3}}|(?={_GIVEN_NAME_PATTERN} {_PARTICLES}\p{{Lu}}[\p{{Ll}}'’.]))"
    rf"((?:(?:{_GIVEN_NAME_PATTERN} ){{1,3}}|{_CAPITALISED} )?(?:\p{{Lu}}\. ){{0,2}}{_PARTICLES}{_CAPITALISED}(?:-{_CAPITALISED})?)"
)

_HOUSE_NUMBER = r"[1-9]\d{0,4}[A-Za-z]?"
_STREET_NAME = f"{_CAPITALISED}(?:[ -]{_CAPITALISED}){{0,2}}"
_STREET_SUFFIX = _regex_alternation(map(str.lower, STREET_WORDS["german"]))
_STREET_FORMS = (
    f"{_NUMBER_START}{_HOUSE_NUMBER} {_STREET_NAME} {_regex_alternation(STREET_WORDS['english'])}",
    f"{_NUMBER_START}{_HOUSE_NUMBER},? {_regex_alternation(STREET_WORDS['french'])} {_PARTICLES}{_STREET_NAME}",
    f"{_regex_alternation(STREET_WORDS['spanish'])} {_PARTICLES}{_STREET_NAME},? {_HOUSE_NUMBER}",
    rf"\p{{Lu}}\p{{Ll}}++(?:(?<={_STREET_SUFFIX})| {_regex_alternation(STREET_WORDS['german'])}) {_HOUSE_NUMBER}",
)
# Reject a house number followed by more digit groups, since it may be the start of a phone number.
_STREET = (
    _regex_alternation(_STREET_FORMS)
    + _NUMBER_END
    + r"(?!(?<=\d)(?:-\d{2,3}[ .-]\d{4}|[ -]\d{4,6}[ -]\d{4}))"
)
# The identifying parts of an address: the house number and the words of the street name.
_STREET_PART = rf"\d+|(?!{_regex_alternation(*STREET_WORDS.values())}{_WORD_END})\p{{Lu}}\p{{Ll}}+?(?={_STREET_SUFFIX}?(?!\p{{Ll}}))"

# First-character prefilter for every type except email. Most words fail it and skip the remaining patterns.
_START_LOOKAHEAD = (
    rf"(?=[\d+(\p{{Lu}}f{''.join(word[0] for word in STREET_WORDS['spanish'])}])"
)


@dataclass(frozen=True)
class KeyedRandom:
    """Keyed random generator for one entity and attempt. `extra` characters widen an exhausted value space."""

    key: str
    seed: Column
    extra: int

    def below(self, limit: Column | int, index: Column | int) -> Column:
        return pmod(xxhash64(self.seed, lit(index)), lit(limit)).cast("int")

    def scramble(self, text: Column) -> Column:
        """Randomise lower-case `text` within each character class, prepending `extra` copies of its first character."""

        def replace_char(char: Column, index: Column) -> Column:
            choices = (
                when(
                    char.rlike(pattern),
                    substring(lit(alphabet), self.below(len(alphabet), index) + 1, 1),
                )
                for pattern, alphabet in CHARACTER_CLASSES
            )
            return coalesce(*choices, char)

        padded = concat(repeat(substring(text, 1, 1), self.extra), text)
        return array_join(transform(split(padded, ""), replace_char), "")

    def digits(self, count: Column) -> Column:
        indices = sequence(lit(1), count + self.extra)
        return array_join(
            transform(indices, lambda index: self.below(10, index).cast("string")), ""
        )


@dataclass(frozen=True)
class EntityType:
    """A PII type. `identity` normalises a mention to its entity key, `invent` generates a surrogate for that key, and
    `dress` formats the surrogate to match a mention."""

    name: str
    pattern: str
    identity: Callable[[Column], Column]
    invent: Callable[[Column, KeyedRandom], Column]
    dress: Callable[[Column, Column], Column]


def extract_names(text: Column) -> Column:
    """Return the distinct tokens of person names that start with a title or a known given name."""
    full_names = array_join(regexp_extract_all(text, lit(_PERSON), 1), " ")
    return array_distinct(regexp_extract_all(full_names, lit(_CAPITALISED), 0))


def build_mention_pattern(names: Column) -> Column:
    """Build the regex that matches every PII mention in a text, including standalone occurrences of `names`."""
    number_pattern = (
        rf"(?=[\d+(]){_NUMBER_START}(?:{'|'.join(_NUMBERS.values())}){_NUMBER_END}"
    )
    name_pattern = concat(
        lit(r"|(?=\p{Lu})(?:"), array_join(names, "|"), lit(f"){_WORD_END}")
    )
    base_pattern = lit(
        f"{_WORD_START}(?:{_EMAIL}|{_START_LOOKAHEAD}(?:{_IBAN}|{_IPV6}|{number_pattern}|{_STREET}"
    )
    return concat(
        base_pattern, when(size(names) > 0, name_pattern).otherwise(""), lit("))")
    )


def _extract_digits(mention: Column) -> Column:
    return regexp_replace(mention, r"\D", "")


def _match_layout(mention: Column, surrogate: Column) -> Column:
    """Format `surrogate` with the separators of `mention`, appending any leftover characters."""

    def count_consumed(length: Column) -> Column:
        return regexp_count(left(mention, length), lit(r"\w"))

    def replace_char(char: Column, index: Column) -> Column:
        return when(
            char.rlike(r"\w"), substring(surrogate, count_consumed(index + 1), 1)
        ).otherwise(char)

    formatted = array_join(transform(split(mention, ""), replace_char), "")
    return concat(formatted, substr(surrogate, count_consumed(F.length(mention)) + 1))


def _match_case(mention: Column, surrogate: Column) -> Column:
    def copy_case(original: Column, char: Column) -> Column:
        return when(original.rlike(r"\p{Lu}"), upper(char)).otherwise(char)

    return array_join(zip_with(split(mention, ""), split(surrogate, ""), copy_case), "")


def _make_prefix_scrambler(
    suffix_pattern: str,
) -> Callable[[Column, KeyedRandom], Column]:
    def scramble_prefix(text: Column, rng: KeyedRandom) -> Column:
        prefix, suffix = (
            regexp_extract(text, f"^(.+?)({suffix_pattern})?$", group)
            for group in (1, 2)
        )
        return concat(rng.scramble(prefix), suffix)

    return scramble_prefix


def _strip_country_code(phone: Column) -> Column:
    return regexp_replace(phone, _COUNTRY_CODE, "")


def _extract_national_digits(phone: Column) -> Column:
    return _extract_digits(_strip_country_code(phone))


def _format_phone(mention: Column, surrogate: Column) -> Column:
    return concat(
        regexp_extract(mention, _COUNTRY_CODE, 0),
        _match_layout(_strip_country_code(mention), surrogate),
    )


def _generate_number(digits: Column, rng: KeyedRandom) -> Column:
    """Generate a same-length number with a leading digit from 2 to 8, valid for phone numbers and national IDs."""
    return concat(
        (rng.below(7, 0) + 2).cast("string"), rng.digits(F.length(digits) - 1)
    )


def _generate_ipv4(address: Column, rng: KeyedRandom) -> Column:
    def generate_octet(octet: Column, index: Column) -> Column:
        if rng.extra:
            return rng.below(256, index)
        by_length = array(
            rng.below(9, index) + 1,
            rng.below(90, index) + 10,
            rng.below(155, index) + 100,
        )
        return element_at(by_length, F.length(octet))

    return array_join(
        transform(split(address, r"\."), generate_octet).cast("array<string>"), "."
    )


def _normalize_ipv6(address: Column) -> Column:
    """Expand an IPv6 address to eight lower-case groups without leading zeros."""
    zeros = repeat(lit("0:"), 8 - regexp_count(address, lit(_HEX_GROUP)))
    return regexp_replace(
        replace(lower(address), lit("::"), concat(lit(":"), zeros)), r"\b0+\B", ""
    )


def _generate_ipv6(address: Column, rng: KeyedRandom) -> Column:
    """Generate an address in the same range, keeping group lengths and zero groups until that format is exhausted."""

    def generate_group(group: Column, index: Column) -> Column:
        min_value = F.pow(16.0, F.length(group) - 1).cast("int")
        value = when(group == "0", 0).otherwise(
            min_value + rng.below(15 * min_value, index)
        )
        return when(index == 0, group).otherwise(
            lower(F.hex(rng.below(2**16, index) if rng.extra else value))
        )

    return array_join(transform(split(address, ":"), generate_group), ":")


def _format_ipv6(mention: Column, surrogate: Column) -> Column:
    """Compress and zero-pad `surrogate` to match `mention`, or leave it expanded if that would change its value."""
    groups = split(mention, ":")

    def format_group(group: Column, index: Column) -> Column:
        offset = when(index >= array_position(groups, ""), 8 - size(groups)).otherwise(
            0
        )
        return lpad(get(split(surrogate, ":"), index + offset), F.length(group), "0")

    formatted = array_join(transform(groups, format_group), ":")
    address = let(
        formatted,
        lambda value: when(_normalize_ipv6(value) == surrogate, value).otherwise(
            surrogate
        ),
    )
    return when(mention.rlike("[A-F]"), upper(address)).otherwise(address)


def _extract_street_parts(mention: Column) -> Column:
    return lower(array_join(regexp_extract_all(mention, lit(_STREET_PART), 0), " "))


def _generate_street(parts: Column, rng: KeyedRandom) -> Column:
    return regexp_replace(rng.scramble(parts), r"\b0", "1")


def _format_street(mention: Column, surrogate: Column) -> Column:
    return interleave(split(mention, _STREET_PART), split(initcap(surrogate), " "))


def _luhn_sum(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return total(transform(split(reverse(digits), ""), apply_weight)).cast("int")


def _generate_card_number(digits: Column, rng: KeyedRandom) -> Column:
    """Generate a card number on the same network that passes the Luhn check if and only if the original does."""

    def append_check_digit(payload: Column) -> Column:
        check_digit = pmod(
            _luhn_sum(digits) - _luhn_sum(concat(payload, lit("0"))), lit(10)
        )
        return concat(payload, check_digit.cast("string"))

    return let(
        concat(substring(digits, 1, 1), rng.digits(F.length(digits) - 2)),
        append_check_digit,
    )


def _generate_iban(iban: Column, rng: KeyedRandom) -> Column:
    """Generate an IBAN with the same country code and bank letters, and valid check digits."""
    country, bank, number = (
        regexp_extract(iban, r"^(..)..([A-Z]*)(\d*)$", group) for group in (1, 2, 3)
    )

    def update_mod97(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    def build_iban(bban: Column) -> Column:
        check_digits = 98 - aggregate(
            split(concat(bban, country, lit("00")), ""), lit(0), update_mod97
        )
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), bban)

    return let(concat(bank, rng.digits(F.length(number))), build_iban)


def _generate_given_name(name: Column, rng: KeyedRandom) -> Column:
    """Map a name to another of the same script and gender, using a keyed cyclic permutation to avoid collisions."""
    successors = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            map(str.lower, names),
            key=lambda x: hmac.digest(rng.key.encode(), x.encode(), "sha256"),
        )
        successors.update(zip(shuffled, shuffled[1:] + shuffled[:1], strict=True))
    return collection_literal(successors, "map<string, string>")[name]


# Order matters: a mention is assigned the first type whose pattern fully matches it.
ENTITY_TYPES = (
    EntityType("email", _EMAIL, lower, _make_prefix_scrambler(r"\.[^.]+"), _match_case),
    EntityType(
        "iban",
        _IBAN,
        lambda mention: translate(mention, " ", ""),
        _generate_iban,
        _match_layout,
    ),
    EntityType("ipv4", _NUMBERS["ipv4"], lower, _generate_ipv4, _match_case),
    EntityType("ipv6", _IPV6, _normalize_ipv6, _generate_ipv6, _format_ipv6),
    EntityType(
        "phone",
        _NUMBERS["phone"],
        _extract_national_digits,
        _generate_number,
        _format_phone,
    ),
    EntityType(
        "card", _NUMBERS["card"], _extract_digits, _generate_card_number, _match_layout
    ),
    EntityType(
        "national_id",
        _NUMBERS["national_id"],
        _extract_digits,
        _generate_number,
        _match_layout,
    ),
    EntityType(
        "street", _STREET, _extract_street_parts, _generate_street, _format_street
    ),
    EntityType(
        GIVEN_NAME, _GIVEN_NAME_PATTERN, lower, _generate_given_name, _match_case
    ),
    EntityType(
        "family_name",
        _CAPITALISED,
        lower,
        _make_prefix_scrambler("|".join(GENDERED_SUFFIXES)),
        _match_case,
    ),
)
