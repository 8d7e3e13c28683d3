"""Distinguish random strings from ordinary identifiers using two character-level Markov models.

Each model gives the probability of a character given the previous one. A token's score is the
log-likelihood ratio of the random model to the ordinary model.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    initcap,
    inline,
    instr,
    left,
    length,
    lit,
    log2,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from growthmart.functions.numeric import collection_literal, integer_divide
from growthmart.llm.documents import hash_sample
from growthmart.llm.expressions import let, total

ALPHABET = string.ascii_lowercase + string.ascii_uppercase + string.digits + "+/_-"
# State 0 represents both the start of a token and any character outside the alphabet.
_NUM_STATES = len(ALPHABET) + 1
_UNITS_PER_BIT = 100
# Length is capped because longer runs of letters are not representative of ordinary words.
_PLAIN_WORD = r"(?<![A-Za-z0-9+/])(?:[A-Z]?[a-z]{3,32}|[A-Z]{4,32})(?![A-Za-z0-9+/])"

# Common source code terms, so the model learns identifier patterns even from a prose-only corpus.
CODE_WORDS = """
    abstract access account adapter address application array async authentication background buffer builder byte
    cache callback check class client column config connection context controller convert count create current
    database default delete dependency directory display document error event exception execute factory field file
    filter format function get global handler header http index initialize instance item json key layout length list
    load manager mapping max message method module name network number object option package parameter path project
    property provider query queue request resource response result schema server service session set size string
    system table test text thread timeout type update url user utf8 validate value version view window worker zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio of every transition, in hundredths of a bit."""

    ratios: tuple[int, ...]

    @classmethod
    def fit(cls, samples: DataFrame, smoothing: float = 0.5) -> RandomnessModel:
        """Fit the model on transition counts from ``samples`` (``token``, ``is_random``), dropping rows with nulls.

        ``smoothing`` is added to every count. With no samples both models are uniform and every score is 0.
        """
        observed = samples.dropna(subset=["token", "is_random"]).select(
            explode(_transitions(col("token"))).alias("id"), "is_random"
        )
        all_transitions = samples.sparkSession.range(_NUM_STATES**2, numPartitions=1)
        counts = (
            observed.unionByName(all_transitions, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                (count_if("is_random") + smoothing).alias("random"),
                (count_if(~col("is_random")) + smoothing).alias("ordinary"),
            )
        )
        state_window = Window.partitionBy(integer_divide(col("id"), _NUM_STATES))
        logp_random, logp_ordinary = (
            log2(col(name) / F.sum(name).over(state_window))
            for name in ("random", "ordinary")
        )
        ratio_rows = counts.select(
            "id", F.round((logp_random - logp_ordinary) * _UNITS_PER_BIT).cast("int")
        ).collect()
        return cls(tuple(ratio for _, ratio in sorted(ratio_rows)))

    def bits(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in bits: positive if it looks random, negative if ordinary."""
        ratios = collection_literal(self.ratios, "array<int>")
        return (
            total(
                transform(
                    _transitions(token),
                    lambda transition_id: get(ratios, transition_id),
                )
            )
            / _UNITS_PER_BIT
        )


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = 2000, pairs_per_document: int = 24
) -> DataFrame:
    """Generate synthetic training samples for `RandomnessModel.fit` from at most ``max_documents`` unlabelled texts.

    Each text yields ``pairs_per_document`` ordinary tokens: long words and identifiers in common naming styles,
    drawn from the text or `CODE_WORDS`. It also seeds the same number of random tokens in typical API key alphabets.
    """
    texts = docs.select(xxhash64("doc_id").alias("seed"), "text")
    sampled_texts = hash_sample(
        texts, col("seed"), max_documents, texts.count()
    ).repartition("seed")
    code_words = collection_literal(CODE_WORDS, "array<string>")
    doc_words = regexp_extract_all("text", lit(_PLAIN_WORD), 0)

    def build_pair(words: Column, index: Column) -> Column:
        seed = xxhash64("seed", index)
        identifier = _random_identifier(
            when((index % 4 > 0) & (size(words) > 0), words).otherwise(code_words), seed
        )
        return struct(
            identifier.alias("ordinary"), _random_string(seed).alias("random")
        )

    indices = sequence(lit(1), lit(pairs_per_document))
    pairs = let(
        doc_words,
        lambda words: transform(indices, lambda index: build_pair(words, index)),
    )
    samples = sampled_texts.select(inline(pairs)).unpivot(
        [], ["ordinary", "random"], "kind", "token"
    )
    return samples.select("token", (col("kind") == "random").alias("is_random"))


def _transitions(token: Column) -> Column:
    """Return the id of each state transition in the token."""
    states = transform(
        split(token, ""), lambda character: instr(lit(ALPHABET), character)
    )

    def encode_transitions(state_ids: Column) -> Column:
        return transform(
            state_ids,
            lambda state, i: coalesce(get(state_ids, i - 1), lit(0)) * _NUM_STATES
            + state,
        )

    return let(states, encode_transitions)


def _seeded_choice(choices: Column, seed: Column, salt: int) -> Column:
    return get(choices, pmod(xxhash64(seed, lit(salt)), size(choices)).cast("int"))


def _random_identifier(vocabulary: Column, seed: Column) -> Column:
    def apply_style(words: Column) -> Column:
        longest = array_max(
            transform(words, lambda word: struct(length(word), word.alias("word")))
        )["word"]
        lower, capitalised = (
            transform(F.slice(words, 1, 3), case_fn) for case_fn in (F.lower, initcap)
        )
        styles = [
            longest,
            array_join(lower, ""),
            array_join(capitalised, ""),
            concat(lower[0], capitalised[1], capitalised[2]),
            call_function(
                "array_join", lower, _seeded_choice(lit(["_", "_", "-", "/"]), seed, -2)
            ),
            upper(array_join(lower, "_")),
            concat(lower[0], lit("_"), lower[1], pmod(seed, lit(100)).cast("string")),
        ]
        return _seeded_choice(array(*styles), seed, -1)

    return let(
        let(
            vocabulary,
            lambda words: array(
                *[_seeded_choice(words, seed, salt) for salt in range(8)]
            ),
        ),
        apply_style,
    )


def _random_string(seed: Column) -> Column:
    def encode_digest(digest: Column) -> Column:
        base64 = F.base64(unhex(digest))
        base62 = translate(base64, "+/=", "")
        encodings = [
            digest,
            upper(digest),
            base64,
            translate(base64, "+/", "-_"),
            base62,
        ]
        return left(
            _seeded_choice(array(*encodings, upper(base62), F.lower(base62)), seed, -3),
            lit(32),
        )

    return let(sha2(seed.cast("string"), 256), encode_digest)
