"""Recognising personal data and credentials in a text, with built-in functions alone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_TOKEN_PREFIX = r"(?:AKIA|gh[opsu]_|sk-|[ps]k_(?:live|test)_|xox[abp]-|eyJ|Bearer )"
_HEXTET = r"\p{XDigit}{1,4}"
# What each kind of entity looks like. Where several fit, the first applies.
ENTITY_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,255}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z\d]{4}){2,6}(?: ?[A-Z]?\d{1,3})?",
    "ipv6": rf"(?=[\p{{XDigit}}:]{{7}})(?=[a-fA-F:]{{0,38}}\d)(?:(?:{_HEXTET}:){{7}}{_HEXTET}"
    rf"|(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})",
    "ipv4": rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "card": r"\d{16}|[3-6]\d{12,18}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}"
    r"|(?:0\d{1,4}|\(0\d{1,4}\))[ -]\d{3,4}[ -]\d{3,4}|0\d(?:[ .]\d{2}){4}",
}
_SECRET_KEYS = (
    "token|secret|pass(?:word|wd|phrase)|pwd|(?:api|access|private|secret)[_-]?key"
)
_TOKEN_PATTERN = rf"{_TOKEN_PREFIX}[\w-]{{16,}}+(?:[./+~][\w-]++)*+"
# Matched from its equals sign or colon on: up to the closing quote, or else up to white space.
_ASSIGNED_SECRET_PATTERN = (
    rf"""[=:](?<=(?i:{_SECRET_KEYS})["']? ?.) ?(?=[^\p{{L}}\p{{N}}\s]{{0,16}}[\p{{L}}\p{{N}}])"""
    r"""(?:"[^"\n]{4,512}+(?=")|'[^'\n]{4,512}+(?=')|\S{8,}+)"""
)
# What a replacement keeps at the start and at the end of an entity: it gives the type, not the person.
_PRESERVED_PREFIXES = {
    "phone": r"\+\d{1,3}(?=[ .(-])|\+\d",
    "card": r"\d",
    "iban": "[A-Z]{2}",
    "secret": rf"""(?:[=:] ?["']?)?(?:{_TOKEN_PREFIX}(?=.{{16}}))?""",
}
_PRESERVED_SUFFIXES = {
    "email": r"\.\p{L}+",
    "surname": "(?<=...)(?:[oe]va?|sk[ia]|[ое]ва?|ина?|ский|ская|ος|ου|ης|յան)",
}

OPENS = r"(?<![\p{L}\p{N}])"
CLOSES = r"(?![\p{L}\p{N}])"
NAME_WORD = r"(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]{1,40}+"
# Everything that may have to be replaced: the formats, the secrets, and each capitalised word.
CANDIDATE_PATTERN = f"{_ASSIGNED_SECRET_PATTERN}|{OPENS}(?:{'|'.join(ENTITY_PATTERNS.values())}|{_TOKEN_PATTERN}|{NAME_WORD}){CLOSES}"


def is_word(candidate: Column) -> Column:
    """Whether a candidate is just a capitalised word. Only the corpus can tell if that is a name."""
    return candidate.rlike(rf"\A(?!{_TOKEN_PATTERN}){NAME_WORD}\z")


def classify_entity(candidate: Column) -> Column:
    """The kind of a candidate that is no word."""
    formats = (
        F.when(candidate.rlike(rf"\A(?:{pattern})\z"), name)
        for name, pattern in ENTITY_PATTERNS.items()
    )
    return F.coalesce(*formats, F.lit("secret"))


def get_preserved_affixes(mention: Column, kind: Column) -> tuple[Column, Column]:
    """The start and the end of a mention that its replacement keeps, such as a country code or a feminine ending."""

    def by_kind(patterns: dict[str, str], anchored: str) -> Column:
        found = (
            F.when(kind == name, F.regexp_extract(mention, anchored % part, 0))
            for name, part in patterns.items()
        )
        return F.coalesce(*found, F.lit(""))

    return by_kind(_PRESERVED_PREFIXES, r"\A(?:%s)"), by_kind(
        _PRESERVED_SUFFIXES, r"(?iu)(?:%s)\z"
    )
