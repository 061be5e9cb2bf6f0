"""Spelling correction for large sets of names without pairwise comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.operators.components import connected_components
from jobledger.operators.joins import lookup_join
from jobledger.scratch import materialize

# The correct name must have at least this many times the weight of its misspelling.
MIN_WEIGHT_RATIO = 4

# Short names that differ by one letter are more likely to be distinct names. The required weight
# ratio increases by `MIN_WEIGHT_RATIO` for each character that a name falls short of this length.
MIN_DISTINCTIVE_LENGTH = 8


def _patterns(names: DataFrame) -> DataFrame:
    """Generate pattern hashes per `id`. Two names share one exactly when they are one typo apart.

    A pattern is the name with a wildcard replacing a character or inserted between two, or with two
    adjacent characters sorted. The prefix and suffix around each position are hashed with running
    XORs from either end, so the cost is linear in the name's length. Every pattern includes the
    name's digits, since a different number is not a typo.
    """
    char = F.col("character")
    digits_hash = F.xxhash64(F.regexp_replace("name", r"\D", ""))
    char_array = F.array_append(F.regexp_extract_all("name", F.lit("(?s)."), 0), "")
    characters = names.withColumn("digits", digits_hash).select(
        "id", "weight", "digits", F.posexplode(char_array).alias("place", "character")
    )
    forward_window = Window.partitionBy("id").orderBy("place")
    backward_window = Window.partitionBy("id").orderBy(F.desc("place"))
    indexed_chars = characters.withColumn(
        "from_end", F.row_number().over(backward_window)
    )

    def compute_running_hash(
        position_col: str, window: Window, frame_end: int
    ) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.coalesce(
            F.bit_xor(F.xxhash64(char, position_col)).over(frame), F.lit(0)
        )

    prefix_hash = compute_running_hash("place", forward_window, -1)
    next_char = F.lag(char).over(backward_window)
    sorted_pair = [F.least(char, next_char), F.greatest(char, next_char)]
    patterns = F.array(
        F.xxhash64(
            "digits", prefix_hash, compute_running_hash("from_end", backward_window, -1)
        ),
        F.xxhash64(
            "digits", prefix_hash, compute_running_hash("from_end", backward_window, 0)
        ),
        F.xxhash64(
            "digits",
            prefix_hash,
            *sorted_pair,
            compute_running_hash("from_end", backward_window, -2)
        ),
    )
    with_patterns = indexed_chars.select("id", "weight", patterns.alias("patterns"))
    return with_patterns.select("id", "weight", F.explode("patterns").alias("pattern"))


def correct_spelling(names: DataFrame) -> DataFrame:
    """Return (`name`, `corrected`) for the misspelt names among distinct (`name`, `weight`) rows.

    A name is misspelt if it is one typo away from a name with a much higher weight. Each pattern
    keeps only its highest-weight name, which is enough to find each name's highest-weight neighbour.
    """
    names = materialize(names.filter(F.length("name") > 0), "names")
    names = names.withColumn("id", F.xxhash64("name"))
    patterns = materialize(_patterns(names), "patterns")
    best_per_pattern = (
        patterns.groupBy("pattern")
        .agg(
            F.max(F.struct("weight", "id")).alias("best"),
            F.min("weight").alias("lightest"),
        )
        .filter(F.col("best.weight") >= MIN_WEIGHT_RATIO * F.col("lightest"))
    )
    # A pattern matches at most one name per character of the alphabet, so this join has no hot key.
    neighbours = (
        patterns.join(best_per_pattern, "pattern")
        .groupBy("id")
        .agg(F.max("best").alias("best"))
    )
    sort_key = F.struct((-F.col("weight")).alias("lightness"), "name")
    required_ratio = MIN_WEIGHT_RATIO * F.greatest(
        MIN_DISTINCTIVE_LENGTH + 1 - F.length("name"), F.lit(1)
    )
    misspellings = (
        names.join(neighbours, "id")
        .filter(F.col("best.weight") >= required_ratio * F.greatest("weight", F.lit(1)))
        .select(sort_key.alias("own"), "best.id")
    )
    edges = misspellings.join(names.select("id", sort_key.alias("best")), "id").drop(
        "id"
    )
    components = connected_components(edges)
    return components.select(
        F.col("node.name").alias("name"), F.col("root.name").alias("corrected")
    )


def with_corrections(df: DataFrame, name_col: str, weight_col: str) -> DataFrame:
    """Add `corrected`, the spell-corrected `name_col`, weighting names by the sum of `weight_col`."""
    names = df.groupBy(F.col(name_col).alias("name")).agg(
        F.sum(weight_col).alias("weight")
    )
    corrections = correct_spelling(names).withColumnRenamed("name", name_col)
    return lookup_join(df, corrections, [name_col]).withColumn(
        "corrected", F.coalesce("corrected", name_col)
    )


def correct_double_typos(df: DataFrame, name_col: str, weight_col: str) -> DataFrame:
    """Correct phrases in `name_col` that differ from a much higher-weight one by two typos in a word.

    Phrases share a block if they match on all other words and on that word's first or last letter.
    Each phrase is compared only with the highest-weight phrase in the block.
    """
    phrases = df.groupBy(name_col).agg(F.sum(weight_col).alias("weight"))
    phrases = materialize(phrases.withColumn("id", F.xxhash64(name_col)), "phrases")
    words = phrases.select(
        "id", "weight", F.posexplode(F.split(name_col, " ")).alias("place", "word")
    )
    word = F.col("word")
    word_hash = F.xxhash64("word", "place")
    context_hash = (
        F.bit_xor(word_hash).over(Window.partitionBy("id")).bitwiseXOR(word_hash)
    )
    boundary_letters = F.posexplode(
        F.array(F.left(word, F.lit(1)), F.right(word, F.lit(1)))
    )
    candidates = words.withColumn("context", context_hash).select(
        "*", boundary_letters.alias("side", "letter")
    )
    blocking_keys = ["context", "place", "side", "letter"]
    best_per_block = candidates.groupBy(*blocking_keys).agg(
        F.max(F.struct("weight", "id", "word")).alias("best")
    )

    # A transposition has edit distance 2 between the words and 0 between their sorted letters.
    # Other typos have distance 1 between the words and at most 2 between their sorted letters.
    best_word = F.col("best.word")
    sorted_letters = [
        F.array_join(F.sort_array(F.split(text, "")), "") for text in (word, best_word)
    ]
    distances = [
        F.levenshtein(*pair, threshold=4)
        for pair in ((word, best_word), sorted_letters)
    ]
    is_similar = (F.least(*distances) >= 0) & (
        distances[0] + F.ceil(distances[1] / 2) <= 4
    )
    is_eligible = (F.length(best_word) >= MIN_DISTINCTIVE_LENGTH - 1) & ~F.concat(
        word, best_word
    ).rlike(r"\d")
    is_rare = MIN_WEIGHT_RATIO**2 * F.col("weight") <= F.col("best.weight")
    matches = lookup_join(candidates, best_per_block, blocking_keys).filter(
        is_rare & is_eligible & is_similar
    )
    targets = matches.groupBy("id").agg(F.max("best")["id"].alias("target"))
    target_phrases = phrases.select(
        F.col("id").alias("target"), F.col(name_col).alias("_mended")
    )
    corrections = (
        phrases.join(targets, "id")
        .join(target_phrases, "target")
        .select(name_col, "_mended")
    )
    joined = lookup_join(df, materialize(corrections, "mended-phrases"), [name_col])
    return joined.withColumn(name_col, F.coalesce("_mended", name_col)).drop("_mended")
