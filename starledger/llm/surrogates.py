"""Replace PII with synthetic values of the same kind, so that texts remain natural training data.

Mentions belong to the same entity if their letters and digits match, ignoring case and separators.
Each entity gets one corpus-wide surrogate derived from a keyed hash, which is rendered in the format
of each mention. Collision checks ensure that no two entities share a surrogate and that no surrogate
matches a real value in the corpus.
"""

import hashlib
import json
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.columns import bind, extract_matches, total
from starledger.llm.entities import (
    CANDIDATE_PATTERN,
    is_word,
    get_preserved_affixes,
    classify_entity,
)
from starledger.llm.people import (
    FEMALE,
    GIVEN_NAMES,
    MALE,
    NameLists,
    find_names,
    extract_name_phrases,
)
from starledger.operators.skew import skew_aware_join
from starledger.sources.places import row_id_column, ensure_row_ids, rows_at
from starledger.sources.scratch import materialize, release

# (consonants, vowels) for each alphabet, followed by basic letter ranges for other scripts.
_ALPHABETS = {
    "Latin": ("bcdfghjklmnprstvwz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрстфх", "аеиоу"),
    "Greek": ("βγδζθκλμνπρτφχ", "αεηιοω"),
    "Armenian": ("բգդզթլկհմնպսվտր", "աեիո"),
}
_SCRIPT_LETTER_RANGES = {
    "Arabic": "بغ",
    "Devanagari": "कन",
    "Han": "一龥",
    "Hangul": "가힣",
    "Hebrew": "את",
    "Hiragana": "あん",
}
# Suffixes for synthetic given names, by script and gender.
_NAME_SUFFIXES = {
    "Latin": {FEMALE: "a", MALE: "o"},
    "Cyrillic": {FEMALE: "а", MALE: "н"},
    "Greek": {FEMALE: "α", MALE: "ς"},
    "Armenian": {FEMALE: "ե", MALE: "մ"},
}

_ENTITY_KEY = ["kind", "head", "body", "tail"]
_ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]"
_ATTEMPTS_PER_BATCH = 16
_NAME_LIST_ATTEMPTS = 48
_ATTEMPTS_PER_LENGTH = 64
_MAX_ATTEMPTS = 1024


def pseudonymize_pii(
    docs: DataFrame, secret_key: str, given_names: NameLists = GIVEN_NAMES
) -> DataFrame:
    """Return doc_id, pseudonymized text, n_replaced and the sorted ``kinds`` found for each row of docs (doc_id, text).

    The kinds are email, phone, ipv4, ipv6, card, iban, ssn, secret, given_name and surname. Surrogates preserve
    separators, case, script, gender, phone country code, card network and check digit validity. A given name is
    replaced with one of ``given_names`` not used in the corpus, falling back to a synthetic name with a gendered
    suffix. All other surrogates also preserve length. They grow only if a format runs out of unused values, or
    if a letter such as ß expands to two when uppercased. See ``people`` for name detection; a name whose
    gender cues are tied is assigned neither gender.

    All other text, including null text, is unchanged. Long texts are rewritten in full, in roughly linear time
    regardless of how many names they contain. Duplicate rows each get a result, other columns are ignored, and
    empty input gives empty output. Only texts containing a mention are shuffled. Surrogates are deterministic
    for a given key and corpus. The query plan contains a digest of the key, and original values are written to
    the shared scratch directory, so treat both as being as sensitive as the corpus itself.
    """
    texts = ensure_row_ids(docs.select("doc_id", "text"))
    texts = texts.select("*", row_id_column(texts))
    scanned = materialize(
        texts.select(
            "place",
            extract_matches("text", CANDIDATE_PATTERN).alias("found"),
            extract_name_phrases(F.col("text")).alias("phrases"),
        )
    )
    candidates = scanned.select("place", F.posexplode("found").alias("spot", "mention"))
    mention = F.col("mention")
    names = find_names(
        scanned.filter(F.col("phrases") != ""),
        candidates.filter(is_word(mention)),
        given_names,
    )
    name_kind = F.when(F.col("gender").isNull(), "surname").otherwise("given_name")
    identifiers = candidates.filter(~is_word(mention)).withColumn(
        "kind", classify_entity(mention)
    )
    detected = materialize(
        _with_entity_key(
            identifiers.unionByName(
                names.withColumn("kind", name_kind), allowMissingColumns=True
            )
        )
    )
    mentions = detected.filter(F.coalesce("is_name", F.lit(True)))

    entities = mentions.groupBy(*_ENTITY_KEY).agg(F.min("gender").alias("gender"))
    real_values = detected.select(F.concat("head", "body", "tail")).distinct()
    with_surrogates = skew_aware_join(
        mentions,
        assign_surrogates(entities, real_values, secret_key, given_names),
        _ENTITY_KEY,
    )
    edit = F.struct(
        "spot", F.lit(False).alias("original"), _format_like_mention().alias("shown")
    )
    edits_by_doc = with_surrogates.select("place", "kind", edit.alias("edit")).groupBy(
        "place"
    )
    edits = materialize(
        edits_by_doc.agg(
            F.collect_list("edit").alias("edits"), F.collect_set("kind").alias("kinds")
        )
    )
    unchanged = rows_at(texts, scanned.join(edits, "place", "left_anti"))
    release(scanned, detected)

    rewritten = (
        rows_at(texts, edits)
        .join(edits, "place")
        .select(
            "doc_id",
            _apply_edits(F.col("text"), F.col("edits")).alias("text"),
            F.size("edits").cast("long").alias("n_replaced"),
            F.sort_array("kinds").alias("kinds"),
        )
    )
    return rewritten.union(unchanged.select("doc_id", "text", F.lit(0), F.array()))


def assign_surrogates(
    entities: DataFrame,
    real_values: DataFrame,
    secret_key: str,
    given_names: NameLists = GIVEN_NAMES,
) -> DataFrame:
    """Assign each distinct entity (kind, head, body, tail, gender) a ``surrogate`` to replace its body.

    Each entity picks the first candidate in its keyed sequence that is not in ``real_values`` or already assigned.
    On a collision the smallest entity key wins and the others retry, so the result is independent of row order.
    """
    candidate = _generate_candidate(
        hashlib.sha256(secret_key.encode()).hexdigest(), given_names
    )
    full_value = F.concat("head", "surrogate", "tail")
    value = (
        F.when(F.col("kind") == "given_name", _normalize_text(full_value))
        .otherwise(full_value)
        .alias("value")
    )
    pending = materialize(entities)
    used_values = materialize(real_values.toDF("value"))
    assignments = [
        pending.select(*_ENTITY_KEY, F.col("body").alias("surrogate")).limit(0)
    ]

    attempts = range(1)
    while not pending.isEmpty():
        if attempts.start >= _MAX_ATTEMPTS:
            raise RuntimeError(
                "the corpus uses up nearly all values of one kind, so no distinct surrogates are left"
            )
        candidates = (
            pending.withColumn("attempt", F.explode(F.lit(list(attempts))))
            .withColumn("surrogate", F.explode(F.array(candidate)))
            .select("*", value)
            .join(used_values, "value", "left_anti")
        )
        first_candidates = candidates.groupBy(*_ENTITY_KEY).agg(
            F.min_by("surrogate", "attempt").alias("surrogate")
        )
        winners = first_candidates.groupBy(value).agg(
            F.min(F.struct(*_ENTITY_KEY, "surrogate")).alias("winner")
        )
        assigned = materialize(winners.select("value", "winner.*"))
        assignments.append(assigned.drop("value"))
        used_values = used_values.union(assigned.select("value"))
        pending = materialize(pending.join(assigned, _ENTITY_KEY, "left_anti"))
        attempts = range(attempts.stop, attempts.stop + _ATTEMPTS_PER_BATCH)
    return reduce(DataFrame.unionByName, assignments)


def _apply_edits(text: Column, edits: Column) -> Column:
    """Replace candidate matches with their edits. An edit sorts before the original, so it takes precedence."""

    def to_entry(candidate: Column, position: Column) -> Column:
        return F.struct(
            position.alias("spot"),
            F.lit(True).alias("original"),
            candidate.alias("shown"),
        )

    def deduplicate_by_position(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, index: ~entry["spot"].eqNullSafe(
                F.get(entries, index - 1)["spot"]
            ),
        )

    entries = F.sort_array(
        F.concat(edits, F.transform(extract_matches(text, CANDIDATE_PATTERN), to_entry))
    )
    return _interleave(
        F.split(text, CANDIDATE_PATTERN),
        bind(entries, deduplicate_by_position)["shown"],
    )


def _normalize_text(text: Column | str) -> Column:
    # Uppercasing unifies spellings such as ß and SS. Spark would optimize away an upper() directly inside lower().
    return F.lower(F.regexp_replace(F.upper(text), r"[^\p{L}\p{N}]+", ""))


def _with_entity_key(mentions: DataFrame) -> DataFrame:
    """Split mentions into ``opening``, ``middle`` and ``ending``, and add the normalized forms head, body and tail."""
    mention, kind = F.col("mention"), F.col("kind")
    middle_length = F.length(mention) - F.length("opening") - F.length("ending")
    parsed = mentions.withColumns(
        dict(zip(("opening", "ending"), get_preserved_affixes(mention, kind)))
    )
    parsed = parsed.withColumn(
        "middle", F.substring(mention, F.length("opening") + 1, middle_length)
    ).drop("mention")
    body = F.when(kind == "ipv4", F.col("middle")).otherwise(_normalize_text("middle"))
    return parsed.withColumns(
        {
            "head": _normalize_text("opening"),
            "body": body,
            "tail": _normalize_text("ending"),
        }
    )


def _generate_candidate(key_digest: str, given_names: NameLists) -> Column:
    """Generate an entity's candidate surrogate for an ``attempt``. It grows by one character every 64 attempts."""
    kind = F.col("kind")
    body = F.col("body")
    attempt = F.col("attempt")
    pad_length = F.floor(attempt / _ATTEMPTS_PER_LENGTH).cast("int")
    padded_body = F.concat(
        body, F.repeat(F.right(F.concat(F.lit("0"), body), F.lit(1)), pad_length)
    )

    def select_for_given_name(choices: dict[tuple[str, str], Column]) -> Column:
        conditions = (
            body.rlike(rf"\p{{Is{script}}}") & (F.col("gender") == gender)
            for script, gender in choices
        )
        return F.when(
            kind == "given_name", F.coalesce(*map(F.when, conditions, choices.values()))
        )

    def pick_listed_name(names: list[str]) -> Column:
        start = _seeded_randint(
            F.sha2(F.concat(F.lit(key_digest), body), 384), F.lit(0), len(names)
        )
        name = F.from_json(F.lit(json.dumps(names)), "array<string>")[
            (start + attempt) % len(names)
        ]
        return F.when(attempt < min(len(names), _NAME_LIST_ATTEMPTS), name)

    def apply_format_rules(candidate: Column) -> Column:
        suffixes = {
            (script, gender): F.lit(suffix)
            for script, by_gender in _NAME_SUFFIXES.items()
            for gender, suffix in by_gender.items()
        }
        with_gender_suffix = F.overlay(
            candidate, select_for_given_name(suffixes), F.length(candidate)
        )
        with_check_digits = F.when(
            kind == "card", _with_luhn_check_digit(candidate)
        ).when(kind == "iban", _with_iban_check_digits(candidate))
        with_leading_zero = F.when(
            (kind == "phone") & body.startswith("0"),
            F.overlay(candidate, F.lit("0"), 1),
        )
        return F.coalesce(
            with_gender_suffix, with_check_digits, with_leading_zero, candidate
        )

    def generate_from_seed(seed: Column) -> Column:
        return F.when(kind == "ipv4", _generate_ipv4(seed, pad_length > 0)).otherwise(
            bind(_randomize_characters(padded_body, seed), apply_format_rules)
        )

    listed_name = select_for_given_name(
        {
            group: pick_listed_name(names.lower().split())
            for group, names in given_names.items()
        }
    )
    return F.coalesce(
        listed_name,
        bind(
            F.sha2(F.concat_ws(":", F.lit(key_digest), kind, attempt, body), 384),
            generate_from_seed,
        ),
    )


def _seeded_randint(seed: Column, index: Column, n_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, index), F.lit(n_choices)).cast("int")


def _randomize_characters(text: Column, seed: Column) -> Column:
    """Replace each character with one of the same class. Consonants and vowels alternate to stay pronounceable."""
    is_hex_value = F.col("kind").isin("secret", "ipv6") & F.col("body").rlike(
        r"\A\p{XDigit}+\z"
    )

    def replace_character(character: Column, index: Column, is_hex: Column) -> Column:
        def get_alternating_letters(script: str) -> Column:
            return F.lit(list(_ALPHABETS[script]))[index % 2]

        charset = F.when(character.rlike(r"\p{N}"), string.digits).when(
            is_hex, "abcdef"
        )
        for script in _ALPHABETS:
            charset = charset.when(
                character.rlike(rf"\p{{Is{script}}}"), get_alternating_letters(script)
            )
        for script, (first, last) in _SCRIPT_LETTER_RANGES.items():
            letters = "".join(map(chr, range(ord(first), ord(last) + 1)[:64]))
            charset = charset.when(character.rlike(rf"\p{{Is{script}}}"), letters)
        charset = charset.otherwise(_same_script_letters(character))
        return bind(
            charset,
            lambda letters: F.substring(
                letters, _seeded_randint(seed, index, F.length(letters)) + 1, 1
            ),
        )

    def replace_all(is_hex: Column) -> Column:
        return F.transform(
            extract_matches(text, "."),
            lambda character, index: replace_character(character, index, is_hex),
        )

    return F.array_join(bind(is_hex_value, replace_all), "")


def _same_script_letters(letter: Column) -> Column:
    """Return the letters in the same aligned range of 32 code points, which nearly always belong to one script."""
    range_start = F.ascii(letter).bitwiseAND(~31)
    hex_codes = F.transform(
        F.sequence(range_start, range_start + 31),
        lambda code: F.lpad(F.hex(code), 8, "0"),
    )
    return F.regexp_replace(
        F.lower(F.decode(F.unhex(F.array_join(hex_codes, "")), "UTF-32")), r"\P{L}", ""
    )


def _generate_ipv4(seed: Column, allow_any_width: Column) -> Column:
    def generate_octet(original: Column, index: Column) -> Column:
        width = F.when(allow_any_width, 0).otherwise(F.length(original))
        return (
            F.lit([0, 0, 10, 100])[width]
            + _seeded_randint(seed, index, F.lit([256, 10, 90, 156])[width])
        ).cast("string")

    return F.array_join(F.transform(F.split("body", r"\."), generate_octet), ".")


def _with_luhn_check_digit(candidate: Column) -> Column:
    """Set the last digit to match the original's Luhn checksum, so a valid number stays valid."""

    def luhn_sum(digits: Column) -> Column:
        def luhn_term(digit: Column, index: Column) -> Column:
            value = digit.cast("int") * (1 + index % 2)
            return F.when(value > 9, value - 9).otherwise(value)

        return total(F.transform(extract_matches(F.reverse(digits), "."), luhn_term))

    payload = F.left(candidate, F.length(candidate) - 1)
    return F.concat(
        payload,
        F.pmod(
            luhn_sum(F.col("body")) - luhn_sum(F.concat(payload, F.lit("0"))), 10
        ).cast("string"),
    )


def _with_iban_check_digits(candidate: Column) -> Column:
    """Set the first two digits to the ISO 13616 check digits."""

    def accumulate_mod97(acc: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (acc * F.when(value > 9, 100).otherwise(10) + value) % 97

    account = F.substr(candidate, F.lit(3))
    remainder = F.aggregate(
        extract_matches(F.concat(account, "head", F.lit("00")), "."),
        F.lit(0),
        accumulate_mod97,
    )
    return F.concat(F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _format_like_mention() -> Column:
    """Format the surrogate with the original mention's prefix, suffix, separators and capitalization."""

    def match_case(replacement: Column, original: Column) -> Column:
        return F.when(original != F.lower(original), F.upper(replacement)).otherwise(
            replacement
        )

    kind = F.col("kind")
    middle = F.col("middle")
    surrogate = F.col("surrogate")
    characters = F.zip_with(
        extract_matches(surrogate, "."),
        extract_matches(middle, _ALPHANUMERIC_PATTERN),
        match_case,
    )
    cased_name = F.when(middle == F.upper(middle), F.upper(surrogate)).otherwise(
        F.initcap(surrogate)
    )
    formatted = F.when(kind == "ipv4", surrogate).when(kind == "given_name", cased_name)
    return F.concat(
        "opening",
        formatted.otherwise(
            _interleave(F.split(middle, _ALPHANUMERIC_PATTERN), characters)
        ),
        "ending",
    )


def _interleave(separators: Column, tokens: Column) -> Column:
    return F.array_join(
        F.zip_with(
            separators,
            tokens,
            lambda separator, token: F.concat_ws("", separator, token),
        ),
        "",
    )
