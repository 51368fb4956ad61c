"""Person name detection using corpus-wide statistics on capitalised words.

A text *introduces* a person with a cue, such as a title, or with a known given name followed by more capitalised
words. Given names come from seed lists or are learnt, along with their gender, from cues. A text also *anchors*
two name tokens when they are adjacent, in any order or case. A name token is classified as a name in texts that
introduce or anchor it, and in all other texts unless nearly all of its uses in the corpus are not names.

The regex patterns are constant and all name lookups are joins, so cost is linear in texts and in names.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.columns import extract_matches
from starledger.llm.entities import CLOSES, NAME_WORD, OPENS
from starledger.operators.skew import broadcast_if_small, skew_aware_join
from starledger.sources.scratch import materialize

# Maps (script, gender) to a space-separated string of given names.
NameLists = Mapping[tuple[str, str], str]
FEMALE, MALE, EITHER = "female", "male", "either"

# Common given names by script and gender. They seed name learning and are the preferred surrogates.
GIVEN_NAMES: NameLists = {
    (
        "Latin",
        FEMALE,
    ): "Aisha Alice Amanda Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Greta "
    "Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Maria Marie Mary Michelle Nancy "
    "Olga Olivia Patricia Rachel Sandra Sarah Sofia Sophie Susan",
    (
        "Latin",
        MALE,
    ): "Ahmed Ali Andrew Anthony Antonio Bob Brian Carlos Charles Christopher Daniel David Diego Edward "
    "George Hans Hiroshi Ivan Jacques James Jason Javier Jean John Jose Joseph Juan Kevin Klaus Louis Luis Lukas "
    "Matthew Michael Miguel Mohammed Paul Pedro Peter Pierre Rahul Richard Robert Steven Thomas William",
    (
        "Latin",
        EITHER,
    ): "Alex Andrea Chris Dominique Jamie Jing Kiran Noor Sasha Wei Xin Yuki",
    (
        "Cyrillic",
        FEMALE,
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", FEMALE): "Αικατερίνη Άννα Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    ("Greek", MALE): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}

_POSSESSIVES = "(?i:my|your|his|her|our|their)"
# Cues that precede a name, by gender: titles (a single word after one is a surname) and relationship phrases.
_TITLES = {
    FEMALE: r"(?:Mme|Mrs|Ms|Sra)\.?|Frau|Madame|Miss|Señora",
    MALE: r"(?:Mr|Sr)\.?|Herr|Monsieur|Señor",
    EITHER: r"(?:Dr|Prof)\.?",
}
_RELATIONSHIP_CUES = {
    FEMALE: f"{_POSSESSIVES} (?:aunt|daughter|mother|sister|wife)",
    MALE: f"{_POSSESSIVES} (?:brother|father|husband|son|uncle)",
    EITHER: f"{_POSSESSIVES} (?:colleague|friend|name is)",
}
_PARTICLES = "al|bin|da|de|del|den|der|di|dos|du|la|le|van|von|zu"
_ACCENTED = "ÁÀÂÄÃÅÇÉÈÊËÍÌÎÏÑÓÒÔÖÕØÚÙÛÜÝ"
_UNACCENTED = "AAAAAACEEEEIIIINOOOOOOUUUUY"
# A word is treated as a name corpus-wide if it is confirmed as one in at least 1 in N cases.
_ONE_IN = 20

_TITLE = f"(?:{'|'.join(_TITLES.values())})"
_INITIALS = r"(?:\p{Lu}\. ){0,2}"
_CUE = (
    f"(?:(?:{_TITLE} ){{1,3}}|(?:{'|'.join(_RELATIONSHIP_CUES.values())}) ){_INITIALS}"
)
_WORD = rf"(?=\p{{Lu}})(?!{_TITLE} ){NAME_WORD}{CLOSES}"
_NAME_SEPARATOR = f"(?:-| {_INITIALS}(?:(?:{_PARTICLES}) ){{0,2}})"


def validate_given_names(given_names: NameLists) -> list[str]:
    """Return all listed names, raising unless they are unique title-case words with two or more per script and gender."""
    names = " ".join(given_names.values()).split()
    if not names or any(len(group.split()) < 2 for group in given_names.values()):
        raise ValueError("each script and gender needs two given names or more")
    if len({name.upper() for name in names}) < len(names):
        raise ValueError("a given name may be listed only once")
    if not all(len(name) > 1 and name.isalpha() and name.istitle() for name in names):
        raise ValueError(
            "a given name must be one word: a capital and lower-case letters"
        )
    return names


def extract_name_phrases(text: Column) -> Column:
    """Extract capitalised phrases that follow a cue or have multiple words, one per line. Phrases may span commas."""
    next_word = f"(?:,?{_NAME_SEPARATOR}{_WORD})"
    return F.array_join(
        extract_matches(
            text, f"{OPENS}(?:{_CUE}{_WORD}{next_word}*+|{_WORD}{next_word}++)"
        ),
        "\n",
    )


def find_names(
    phrases: DataFrame, words: DataFrame, given_names: NameLists
) -> DataFrame:
    """Filter capitalised ``words`` (place, spot, mention) to those listed or used as a name anywhere in the corpus.

    ``phrases`` holds the ``extract_name_phrases`` output for the text at each ``place``. Adds ``gender``, which is
    set only for given names, and ``is_name``, which flags whether the word is a name in its own text.
    """
    clauses = materialize(_extract_clauses(phrases))
    name_lookup = materialize(_learn_given_names(clauses, given_names))
    introduced = materialize(_find_introduced_names(clauses, name_lookup))
    anchors = (
        introduced.select("place", "key")
        .union(_find_adjacent_names(phrases, introduced))
        .distinct()
    )
    anchors = materialize(anchors.withColumn("anchored", F.lit(True)))

    by_key = name_lookup.unionByName(anchors, allowMissingColumns=True).groupBy("key")
    known_names = materialize(
        by_key.agg(
            F.max("gender").alias("gender"), F.count("anchored").alias("anchors")
        )
    )
    matches = materialize(
        skew_aware_join(
            words.withColumn("key", _normalize_name("mention")),
            broadcast_if_small(known_names),
            ["key"],
        )
    )
    doc_freq = matches.groupBy("key").agg(F.count_distinct("place").alias("texts"))
    enriched = skew_aware_join(matches, doc_freq, ["key"]).join(
        anchors, ["place", "key"], "left"
    )
    is_name = F.col("anchored").isNotNull() | (
        F.col("anchors") * _ONE_IN >= F.col("texts")
    )
    return enriched.select(*words.columns, "gender", is_name.alias("is_name"))


def _normalize_name(word: Column | str) -> Column:
    return F.translate(F.upper(word), _ACCENTED, _UNACCENTED)


def _extract_clauses(phrases: DataFrame) -> DataFrame:
    """Extract each text's distinct comma-free phrases that can introduce a person, with their words and cue features."""
    clause, n_words = F.col("clause"), F.size("words")

    def has_cue(pattern: str) -> Column:
        return clause.rlike(rf"\A(?:{pattern}) ")

    matches = extract_matches(
        "phrases", f"{OPENS}(?:{_CUE})?{_WORD}(?:{_NAME_SEPARATOR}{_WORD})*+"
    )
    exploded = phrases.select(
        "place", F.posexplode(F.array_distinct(matches)).alias("clause_no", "clause")
    )
    tokenized = exploded.filter(clause.rlike(r"\p{Ll}")).withColumns(
        {
            "cued": clause.rlike(rf"\A{_CUE}"),
            "words": extract_matches(
                F.regexp_replace(clause, rf"\A{_CUE}", ""), NAME_WORD
            ),
        }
    )
    female, male = (
        has_cue(f"{_TITLES[gender]}|{_RELATIONSHIP_CUES[gender]}").cast("int")
        for gender in (FEMALE, MALE)
    )
    starts_given = F.col("cued") & (
        (n_words > 1) | has_cue("|".join(_RELATIONSHIP_CUES.values()))
    )
    return tokenized.filter(F.col("cued") | (n_words > 1)).select(
        "place",
        "clause_no",
        "words",
        "cued",
        starts_given.alias("starts_given"),
        (female - male).alias("vote"),
    )


def _learn_given_names(clauses: DataFrame, given_names: NameLists) -> DataFrame:
    """Return the key and gender of each listed or learnt given name, and whether it ``introduces`` without a cue."""
    validate_given_names(given_names)
    entries = [
        {"name": name, "listed": gender}
        for (_, gender), names in given_names.items()
        for name in names.split()
    ]
    seed_rows = F.inline(
        F.from_json(
            F.lit(json.dumps(entries)), "array<struct<name: string, listed: string>>"
        )
    )
    evidence = clauses.select(
        F.col("words")[0].alias("name"), "starts_given", "vote"
    ).unionByName(
        clauses.sparkSession.range(1, numPartitions=1).select(seed_rows),
        allowMissingColumns=True,
    )
    listed_gender = F.min("listed")
    cue_count = F.count_if("starts_given")
    votes = F.sum(F.when(F.col("starts_given"), F.col("vote")))
    gender = F.coalesce(
        listed_gender,
        F.when(votes > 0, FEMALE).when(votes < 0, MALE).when(cue_count > 0, EITHER),
    )
    introduces = listed_gender.isNotNull() | (cue_count * _ONE_IN >= F.count("*"))
    names = evidence.groupBy(_normalize_name("name").alias("key")).agg(
        gender.alias("gender"), introduces.alias("introduces")
    )
    return names.dropna(subset="gender")


def _find_introduced_names(clauses: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Return the key of each word from a clause's cue or given name onward, with the next word's key in ``follows``."""
    words = clauses.select(
        "place", "clause_no", "cued", F.posexplode("words").alias("word_no", "word")
    )
    enriched = skew_aware_join(
        words.withColumn("key", _normalize_name("word")), name_lookup, ["key"], "left"
    )
    window = Window.partitionBy("place", "clause_no").orderBy("word_no")
    starts_name = F.col("cued") | (
        F.col("introduces")
        & F.col("word").rlike(r"\p{Ll}")
        & F.col("follows").isNotNull()
    )
    flagged = enriched.withColumn("follows", F.lead("key").over(window)).withColumn(
        "named", F.max(starts_name).over(window)
    )
    return flagged.filter("named").select("place", "key", "follows")


def _find_adjacent_names(phrases: DataFrame, introduced: DataFrame) -> DataFrame:
    """Return the place and key of adjacent words that were introduced as a pair anywhere in the corpus."""
    known_pairs = introduced.dropna(subset="follows").select(
        F.sort_array(F.array("key", "follows")).alias("couple")
    )
    bigram = F.explode(
        extract_matches("phrases", f"{OPENS}(?=({_WORD},?{_NAME_SEPARATOR}{_WORD}))", 1)
    ).alias("shown")
    pair_key = F.sort_array(
        extract_matches(
            _normalize_name(F.regexp_replace("shown", f" (?:{_PARTICLES})(?= )", "")),
            NAME_WORD,
        )
    )
    pairs = phrases.select("place", bigram).select("place", pair_key.alias("couple"))
    return skew_aware_join(pairs, known_pairs.distinct(), ["couple"]).select(
        "place", F.explode("couple")
    )
