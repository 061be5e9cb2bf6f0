"""Normalize job titles to roles by stripping seniority, location and employment terms."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions.pay import MIN_ANNUAL_PAY, midpoint
from jobledger.functions.text import fold_case_and_accents, words
from jobledger.operators.joins import lookup_join
from jobledger.operators.pick import first_per_key
from jobledger.operators.ranks import exact_quantiles
from jobledger.operators.spelling import (
    MIN_WEIGHT_RATIO,
    with_corrections,
    correct_double_typos,
)
from jobledger.operators.unions import union_by_name
from jobledger.scratch import materialize

# Seniority keywords in ascending order, and common abbreviations of title words.
SENIORITIES = ("intern", "trainee", "graduate", "junior", "senior", "lead", "principal")
ABBREVIATIONS = {
    "admin": "administrator",
    "dev": "developer",
    "eng": "engineer",
    "jr": "junior",
    "mgr": "manager",
    "snr": "senior",
    "sr": "senior",
}

# Grades and terms of employment, which say nothing about the role.
QUALIFIERS = (
    r"i{1,3}|iv|v|(?:level )?\d+"
    r"|(?:part|full) time|remote|hybrid|on ?site|contract|temporary|nights"
)

# Keywords from above that can also start a role name, or be a role on their own.
ROLE_PREFIXES = ("contract", "graduate", "hybrid", "lead", "principal", "remote")
STANDALONE_ROLES = ("intern", "trainee", "graduate", "lead", "principal")

# Minimum occurrences needed to identify a role prefix from counts alone, and a smoothing prior:
# when data is sparse, a word is assumed to be a qualifier in one out of this many titles.
_TELLING_USES, _ASSUMED_TITLES = 8, 10

# Agent noun suffixes, as in "developer" or "analyst".
_AGENT_SUFFIX_PATTERN = r"(?:er|or|ist|yst|ant|ent|ian|ect|ive)\z"

# Delimiters between title parts: brackets, commas and the like, or a spaced dash or slash.
_SEPARATOR_PATTERN = r"[()\[\],;:|]|\s[-–—/]\s"

# Use possessive quantifiers, since greedy ones overflow the JVM stack on very long titles.
_LEADING_QUALIFIERS_PATTERN = (
    rf"\A(?:(?:{'|'.join(SENIORITIES)}|{QUALIFIERS})(?: |\z))*+"
)
_TRAILING_QUALIFIERS_PATTERN = rf"(?: (?:{QUALIFIERS})(?!\S))++\z"


def _expand_abbreviations(text: Column) -> Column:
    expansions = F.create_map(
        *[F.lit(word) for pair in ABBREVIATIONS.items() for word in pair]
    )
    return F.transform(words(text), lambda word: F.coalesce(expansions[word], word))


def _build_part_variants(titles: DataFrame) -> DataFrame:
    """Split titles into parts indexed by `place`, adding spell-corrected (`mended`) variants."""
    parts = titles.select(
        "title",
        "postings",
        F.posexplode(
            F.transform(F.split("plain", _SEPARATOR_PATTERN), _expand_abbreviations)
        ).alias("place", "words"),
    )
    parts = materialize(
        parts.withColumn("id", F.xxhash64("title", "place")), "title-words"
    )
    tokens = parts.select(
        "id", "postings", F.posexplode("words").alias("position", "word")
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("position", "corrected")))[
        "corrected"
    ]
    corrections = (
        with_corrections(tokens, "word", "postings")
        .groupBy("id")
        .agg(ordered_words.alias("better"))
    )
    corrected_parts = (
        parts.join(corrections, "id")
        .filter("better != words")
        .withColumn("words", F.col("better"))
    )
    return union_by_name([parts, corrected_parts]).select(
        "title",
        "postings",
        "place",
        F.isnotnull("better").alias("mended"),
        F.array_join("words", " ").alias("part"),
    )


def _extract_stems(variants: DataFrame) -> DataFrame:
    """Strip qualifiers from each variant to get its `stem`, dropping qualifier-only variants.

    A standalone rank counts as a stem and is flagged `is_rank`. The word just before the stem is
    restored, and recorded in `kept`, if it is part of the role name.
    """
    modifiers = F.trim(F.regexp_extract("part", _LEADING_QUALIFIERS_PATTERN, 0))
    core = F.regexp_replace(
        F.regexp_replace("part", _LEADING_QUALIFIERS_PATTERN, ""),
        _TRAILING_QUALIFIERS_PATTERN,
        "",
    )
    prefix = F.substring_index("modifiers", " ", -1)
    ranks = F.array_intersect(
        F.array(*map(F.lit, STANDALONE_ROLES)), F.split("modifiers", " ")
    )
    parts = variants.withColumns({"modifiers": modifiers, "core": core}).withColumns(
        {
            "opener": F.when(
                prefix.isin(*ROLE_PREFIXES, *SENIORITIES), prefix
            ).otherwise(""),
            "rank": F.when(F.col("core") == "", F.try_element_at(ranks, F.lit(-1))),
        }
    )
    parts = materialize(parts.drop("part", "modifiers"), "title-parts")
    with_core = parts.filter(F.col("core") != "")
    role_prefixes = materialize(
        _find_role_prefixes(with_core.filter(~F.col("mended"))), "openers"
    )
    stem = F.concat_ws(" ", "kept", "core").alias("stem")
    output_cols = [
        "title",
        "postings",
        "place",
        "mended",
        F.isnotnull("rank").alias("is_rank"),
    ]
    roles = lookup_join(with_core, role_prefixes, ["core", "opener"]).select(
        *output_cols, "kept", stem
    )
    return union_by_name(
        [
            roles,
            parts.dropna(subset="rank").select(
                *output_cols, F.col("rank").alias("stem")
            ),
        ]
    )


def _find_role_prefixes(parts: DataFrame) -> DataFrame:
    """Return the (`core`, `opener`) pairs whose prefix, output as `kept`, is part of the role name.

    A prefix qualifies if the core rarely appears without it, as in "Lead Generation Specialist", or
    if it precedes this core far more often than others, as in "Contract Manager" even when plain
    "Manager" is also common.
    """
    pair_counts = materialize(
        parts.groupBy("core", "opener").agg(F.sum("postings").alias("uses")), "uses"
    )
    # Safe to collect: one row for each of the few prefixes, plus one for no prefix.
    totals = dict(pair_counts.groupBy("opener").sum("uses").collect()) or {"": 0}
    pair_count = F.col("uses")
    prefix = F.col("opener")
    core_total = F.sum(pair_count).over(Window.partitionBy("core"))
    prefix_total = F.create_map(
        *[F.lit(value) for pair in totals.items() for value in pair]
    )[prefix]
    baseline_rate = (prefix_total - pair_count + 1) / (
        sum(totals.values()) - core_total + _ASSUMED_TITLES
    )

    is_required = MIN_WEIGHT_RATIO * (core_total - pair_count) < pair_count
    has_high_lift = pair_count / core_total >= MIN_WEIGHT_RATIO * baseline_rate
    is_supported = (pair_count >= _TELLING_USES) & (is_required | has_high_lift)
    is_role_prefix = (prefix != "") & (
        is_supported | (is_required & prefix.isin(*ROLE_PREFIXES))
    )
    role_prefixes = pair_counts.withColumn("belongs", is_role_prefix).filter("belongs")
    return role_prefixes.select("core", "opener", prefix.alias("kept"))


def _select_main_stems(stems: DataFrame) -> DataFrame:
    """Select the part of each title that names its role.

    Prefer the part that most often appears as a standalone title, then a rank that does, then an
    agent noun, then the first part. A spell-corrected variant needs much higher support to count.
    Parts that nearly always accompany a role, such as locations and employment terms, are excluded.
    """
    title_window = Window.partitionBy("title")
    is_original = ~F.col("mended")
    standalone = (
        stems.filter(is_original)
        .withColumn("alone", F.count("*").over(title_window) == 1)
        .filter("alone")
    )
    support = materialize(
        standalone.groupBy("stem").agg(F.sum("postings").alias("support")), "support"
    )
    score = F.when(is_original, F.col("support")).otherwise(
        F.floor(F.col("support") / MIN_WEIGHT_RATIO)
    )
    scored = (
        lookup_join(stems, support, ["stem"])
        .fillna({"support": 0})
        .withColumn("strength", score)
        .filter(is_original | (F.col("strength") > 0))
    )
    best_variant_score = F.max("strength").over(Window.partitionBy("title", "place"))
    scored = scored.withColumn("rival", F.max("strength").over(title_window))
    scored = scored.withColumn("best", best_variant_score).filter("strength = best")
    scored = materialize(scored, "rated-stems")

    outscored_postings = F.when(F.col("rival") > F.col("strength"), F.col("postings"))
    is_non_role = F.sum(outscored_postings) > MIN_WEIGHT_RATIO * F.max("support")
    non_roles = (
        scored.filter(is_original & ~F.col("is_rank"))
        .groupBy("stem")
        .agg(is_non_role.alias("is_extra"))
    )
    non_roles = materialize(non_roles.filter("is_extra"), "extras")
    is_rank = F.col("is_rank")
    is_supported = F.col("strength") > 0
    is_agent_noun = F.col("stem").rlike(_AGENT_SUFFIX_PATTERN)
    priorities = [is_supported & ~is_rank, F.col("strength"), is_agent_noun, is_rank]
    order_by = [*(priority.desc() for priority in priorities), "mended", "place"]
    main_stems = first_per_key(
        lookup_join(scored, non_roles, ["stem"], "left_anti"), ["title"], order_by
    )
    return main_stems.select("title", "postings", "kept", "stem")


def _find_embedded_roles(stems: DataFrame, roles: DataFrame) -> DataFrame:
    """Return the best-supported multi-word role contained in any part of each title.

    Role lengths are indexed by leading bigram, and only n-grams of those lengths are looked up.
    This finds roles of any length without enumerating all n-grams.
    """
    first_bigram = F.substring_index("corrected", " ", 2)
    word_count = F.array_size(F.split("corrected", " "))
    lengths = roles.filter(
        (F.col("support") >= MIN_WEIGHT_RATIO) & (word_count > 1)
    ).groupBy(first_bigram.alias("pair"))
    lengths = materialize(
        lengths.agg(F.collect_set(word_count).alias("lengths")), "role-lengths"
    )
    keyed_stems = stems.select(
        "title", F.xxhash64("title", "place", "mended").alias("part"), "stem"
    )
    bigrams = F.regexp_extract_all("stem", F.lit(r"(?<!\S)(?=(\S+ \S+))"), 1)
    bigram_positions = keyed_stems.select(
        "part", F.posexplode(bigrams).alias("start", "pair")
    )
    spans = (
        lookup_join(bigram_positions, lengths, ["pair"], "inner")
        .select("part", "start", F.explode("lengths").alias("length"))
        .groupBy("part")
        .agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    )

    def extract_ngrams(tokens: Column) -> Column:
        return F.transform(
            "spans", lambda span: F.slice(tokens, span["start"] + 1, span["length"])
        )

    ngrams = F.array_distinct(
        F.transform(F.array(F.split("stem", " ")), extract_ngrams)[0]
    )
    candidates = keyed_stems.join(spans, "part").select(
        "title", F.explode(ngrams).alias("phrase")
    )
    candidates = candidates.select(
        "title", F.array_join("phrase", " ").alias("corrected")
    )
    return (
        lookup_join(materialize(candidates, "mentions"), roles, ["corrected"], "inner")
        .groupBy("title")
        .agg(F.max(F.struct("support", "corrected")).alias("inner"))
    )


def extract_title_roles(postings: DataFrame) -> DataFrame:
    """Return the `role`, `seniority` and number of `postings` for each distinct title.

    The role is the title's best-supported part, with qualifiers stripped and up to two typos
    corrected. If the title contains a far more common role, as "Data Engineer Python" does, that
    role is used instead. A qualifier-only title has a null role, unless one of the qualifiers is a
    rank such as "Principal".
    """
    title_counts = postings.groupBy("title").agg(F.count("*").alias("postings"))
    titles = materialize(
        title_counts.withColumn("plain", fold_case_and_accents(F.col("title"))),
        "titles",
    )
    stems = materialize(_extract_stems(_build_part_variants(titles)), "stems")
    main_stems = materialize(_select_main_stems(stems), "main-stems")
    main_stems = materialize(
        with_corrections(main_stems, "stem", "postings"), "corrected-stems"
    )
    main_stems = materialize(
        correct_double_typos(main_stems, "corrected", "postings"), "mended-stems"
    )
    roles = materialize(
        main_stems.groupBy("corrected").agg(F.sum("postings").alias("support")), "roles"
    )

    # A prefix kept in the role name sets the seniority only if it appears again in the title.
    expanded_title = F.array_join(_expand_abbreviations(F.col("plain")), " ")
    first_bigram = F.when(
        F.isnotnull("kept"), F.substring_index("stem", " ", 2)
    ).otherwise("")
    remaining_words = F.split(F.replace(expanded_title, first_bigram), " ")
    levels = F.array_intersect(F.array(*map(F.lit, SENIORITIES)), remaining_words)
    seniority = F.try_element_at(levels, F.lit(-1))
    use_embedded_role = F.col("inner.support") >= MIN_WEIGHT_RATIO * F.col("support")
    role = F.coalesce(F.when(use_embedded_role, F.col("inner.corrected")), "corrected")
    main_roles = lookup_join(main_stems.drop("postings"), roles, ["corrected"])
    return (
        titles.join(main_roles, "title", "left")
        .join(_find_embedded_roles(stems, roles), "title", "left")
        .select(
            "title",
            F.initcap(role).alias("role"),
            seniority.alias("seniority"),
            "postings",
        )
    )


def pay_by_role(postings: DataFrame, roles: DataFrame) -> DataFrame:
    """Return the title count, posting count and quartiles of stated annual pay for each role."""
    annual_pay = postings.select("title", midpoint().alias("pay")).filter(
        F.col("pay") >= MIN_ANNUAL_PAY
    )
    resolved_roles = roles.filter(F.col("role").isNotNull())
    quartiles = exact_quantiles(
        lookup_join(
            annual_pay, resolved_roles.select("title", "role"), ["title"], "inner"
        ),
        ["role"],
        "pay",
        {
            "low_quartile_salary": 0.25,
            "median_salary": 0.5,
            "high_quartile_salary": 0.75,
        },
    )
    role_counts = resolved_roles.groupBy("role").agg(
        F.count("*").alias("titles"), F.sum("postings").alias("postings")
    )
    salaried_count = F.coalesce("total", F.lit(0)).alias("salaried_postings")
    return role_counts.join(quartiles, "role", "left").select(
        *role_counts.columns, salaried_count, *quartiles.columns[2:]
    )
