"""Lexicon sentiment scoring on Spark.

Two rule-based scorers read a lexicon table ``(lexicon, term, role, weight)``
where ``role`` is ``word``, ``booster`` or ``negator``:

* **valence** (VADER-style): word weights in [-4, 4], boosters add to the
  magnitude, negators multiply by their (negative) weight, a contrast word
  re-weights the two halves, and the sum is squashed into [-1, 1];
* **polarity** (Pattern-style): the mean of word polarities in [-1, 1], with
  a directly preceding intensifier multiplying and a negator flipping.

Each text becomes an array of tokens and an aligned array of lexicon
entries; the rules are then one higher-order expression (``transform`` /
``aggregate``) evaluated in the JVM.  No Python runs per row, and the same
expression works on a stream because it is stateless.

A lexicon of any size is one row of small maps, split by a hash of the term,
which is broadcast beside the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartpulse.functions.labels import sign_label, threshold_label
from chartpulse.functions.text import whitespace_tokens
from chartpulse.session import checkpoint_root

VALENCE = "valence"
POLARITY = "polarity"
WORD, BOOSTER, NEGATOR = "word", "booster", "negator"

# Constants of the valence rules: the all-caps emphasis added to a word's
# magnitude, the decay of a booster 1, 2 or 3 tokens before the word, the
# weights before / after the contrast word "but", and the normalisation
# constant of s / sqrt(s^2 + alpha).
CAPS_EMPHASIS = 0.733
BOOSTER_DECAY = (1.0, 0.95, 0.9)
CONTRAST_WORD = "but"
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
NORMALIZATION_ALPHA = 15.0

# Maps that a lexicon is split into by a hash of the term, so that looking up
# a term searches few entries.
LEXICON_PARTS = 1024

_ENTRY_TYPE = "struct<role:string,weight:double>"


# A lexicon whose terms take more bytes is joined with the texts' tokens instead.
BROADCAST_BYTES = 32 << 20


@dataclass
class Lexicon:
    """One named lexicon.

    A small one is a table of one row, which scoring puts beside every text;
    a large one has a row for each term.
    """

    name: str
    table: DataFrame            # _lexicon: array of map<term, struct<role, weight>>; or term, entry
    small: bool = True


def _part(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(LEXICON_PARTS)).cast("int")


def load_lexicon(lexicon: DataFrame, name: str) -> Lexicon:
    """All entries of one lexicon, whatever their number.

    Terms are compared in lower case; of repeated terms the greatest entry
    (by role, then weight) counts."""
    entries = (lexicon.filter((F.col("lexicon") == name) & F.col("term").isNotNull())
               .groupBy(F.lower("term").alias("term")).agg(F.max(F.struct("role", "weight")).alias("entry")))
    checkpoint_root(lexicon.sparkSession)  # makes sure that there is a checkpoint folder
    entries = entries.checkpoint()
    if (entries.agg(F.sum(F.octet_length("term") + 32)).first()[0] or 0) > BROADCAST_BYTES:
        return Lexicon(name, entries, small=False)
    parts = entries.groupBy(_part(F.col("term")).alias("part")).agg(
        F.map_from_entries(F.collect_list(F.struct("term", "entry"))).alias("terms"))
    row = parts.agg(F.map_from_entries(F.collect_list(F.struct("part", "terms"))).alias("parts"))
    nothing = F.create_map().cast(f"map<string,{_ENTRY_TYPE}>")
    table = row.select(F.transform(F.sequence(F.lit(0), F.lit(LEXICON_PARTS - 1)),
                                   lambda i: F.coalesce(F.try_element_at("parts", i), nothing)).alias("_lexicon"))
    return Lexicon(name, table.checkpoint())


def load_lexicons(lexicon: DataFrame, names) -> dict:
    return {name: load_lexicon(lexicon, name) for name in names}


# --- aligned lexicon entries ----------------------------------------------

def _with_entries(df: DataFrame, text_col: str, lexicon: Lexicon, tokens_of, lower_tokens: bool,
                  entries_col: str) -> DataFrame:
    """Add an array of lexicon entries aligned with ``tokens_of(text)``.

    A small lexicon is one broadcast row, so nothing is shuffled for the
    lookup.  With a large one, the distinct terms of each distinct text are
    joined with it, and what is found comes back as one map for each text."""
    def term_of(token):
        return token if lower_tokens else F.lower(token)

    if not lexicon.small:
        key = ["_text_key", "_text_key2"]
        keyed = df.withColumns({key[0]: F.xxhash64(text_col), key[1]: F.xxhash64(F.lit(1), text_col)})
        found = (keyed.select(*key, F.explode(F.transform(tokens_of(F.col(text_col)), term_of)).alias("term")).distinct()
                 .join(lexicon.table, "term").groupBy(*key)
                 .agg(F.map_from_entries(F.collect_list(F.struct("term", "entry"))).alias("_found")))
        return (keyed.join(found, key, "left")
                .withColumn(entries_col, F.transform(tokens_of(F.col(text_col)), lambda t: F.try_element_at("_found", term_of(t))))
                .drop(*key, "_found"))

    def look(token):
        term = term_of(token)
        return F.try_element_at(F.get("_lexicon", _part(term)), term)
    return (df.crossJoin(F.broadcast(lexicon.table))
            .withColumn(entries_col, F.transform(tokens_of(F.col(text_col)), look)).drop("_lexicon"))


# --- valence ----------------------------------------------------------------

def _role(e: Column, role: str) -> Column:
    return F.coalesce(e["role"] == role, F.lit(False))


def valence_from_entries(tokens: Column, entries: Column, has_lower: Column,
                         contrast: Column) -> Column:
    """The valence score of one text from its tokens and aligned entries.

    ``has_lower`` says whether any token has a lower-case letter and
    ``contrast`` is the 1-based position of the first "but" (0 if none);
    both are passed in as columns so they are computed once per text, not
    once per token.

    For a word at position i with weight w: start from |w| (plus the caps
    emphasis), then walk the three preceding tokens nearest first; a booster
    adds weight x decay to the magnitude, a negator scales the magnitude by
    |weight| and flips the sign.  The walk is linear in the magnitude, so it
    is written in closed form: M = a3(a2(a1 m0 + c1) + c2) + c3.
    """
    def value(e, i):
        w = e["weight"]
        tok = F.get(tokens, i)
        shouting = has_lower & ~tok.rlike(r"\p{Ll}") & tok.rlike(r"\p{Lu}")
        m = F.abs(w) + F.when(shouting, F.lit(CAPS_EMPHASIS)).otherwise(F.lit(0.0))
        sign = F.signum(w)
        for k, decay in enumerate(BOOSTER_DECAY, start=1):
            prev = F.get(entries, i - k)
            is_neg = _role(prev, NEGATOR)
            a = F.when(is_neg, F.abs(prev["weight"])).otherwise(F.lit(1.0))
            c = F.when(_role(prev, BOOSTER), prev["weight"] * decay).otherwise(F.lit(0.0))
            m = a * m + c
            sign = sign * F.when(is_neg, F.signum(prev["weight"])).otherwise(F.lit(1.0))
        pos = i + 1
        factor = (F.when(contrast == 0, F.lit(1.0))
                  .when(pos < contrast, F.lit(BEFORE_CONTRAST))
                  .when(pos > contrast, F.lit(AFTER_CONTRAST))
                  .otherwise(F.lit(1.0)))
        return F.when(_role(e, WORD), sign * m * factor).otherwise(F.lit(0.0))

    s = F.aggregate(F.transform(entries, value), F.lit(0.0), lambda acc, x: acc + x)
    return F.round(s / F.sqrt(s * s + NORMALIZATION_ALPHA), 4)


def score_valence(df: DataFrame, lexicon: Lexicon, text_col: str = "processed_text",
                  score_col: str = "vader_sentiment_score",
                  label_col: str | None = "vader_sentiment", inclusive: bool = False) -> DataFrame:
    """Add the valence score (and its three-way label) of ``text_col``."""
    out = _with_entries(df, text_col, lexicon, whitespace_tokens, lower_tokens=False,
                        entries_col="_val_e")
    out = (out.withColumn("_val_t", whitespace_tokens(F.col(text_col)))
           .withColumn("_val_l", F.exists("_val_t", lambda t: t.rlike(r"\p{Ll}")))
           .withColumn("_val_c", F.array_position(F.transform("_val_t", F.lower), CONTRAST_WORD)))
    score = valence_from_entries(F.col("_val_t"), F.col("_val_e"), F.col("_val_l"), F.col("_val_c"))
    out = (out.withColumn(score_col, score.cast("double"))
           .drop("_val_e", "_val_t", "_val_l", "_val_c"))
    if label_col:
        out = out.withColumn(label_col, threshold_label(F.col(score_col), inclusive=inclusive))
    return out


# --- polarity ---------------------------------------------------------------

def polarity_from_entries(entries: Column) -> Column:
    """Mean polarity of the word tokens; 0 when there are none.

    A booster directly before a word multiplies it (clamped to [-1, 1]); a
    negator directly before the word, or directly before that booster,
    multiplies it by the negator's weight.
    """
    def value(e, i):
        prev, prev2 = F.get(entries, i - 1), F.get(entries, i - 2)
        boosted = _role(prev, BOOSTER)
        v = F.when(boosted, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), e["weight"] * prev["weight"]))
                   ).otherwise(e["weight"])
        neg_w = (F.when(_role(prev, NEGATOR), prev["weight"])
                 .when(boosted & _role(prev2, NEGATOR), prev2["weight"]))
        v = F.when(neg_w.isNotNull(), v * neg_w).otherwise(v)
        return F.when(_role(e, WORD), F.struct(v.alias("v"), F.lit(1).alias("n")))

    vals = F.filter(F.transform(entries, value), lambda x: x.isNotNull())
    total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x["v"])
    return F.when(F.size(vals) > 0, total / F.size(vals)).otherwise(F.lit(0.0))


def _lower_tokens(text: Column) -> Column:
    return whitespace_tokens(F.lower(text))


def score_polarity(df: DataFrame, lexicon: Lexicon, text_col: str = "processed_text",
                   score_col: str = "textblob_sentiment_score",
                   label_col: str | None = "textblob_sentiment") -> DataFrame:
    """Add the polarity score (and its sign label) of ``text_col``."""
    out = _with_entries(df, text_col, lexicon, _lower_tokens, lower_tokens=True, entries_col="_pol_e")
    score = F.when(F.col(text_col).isNotNull(), polarity_from_entries(F.col("_pol_e")))
    out = out.withColumn(score_col, score.cast("double")).drop("_pol_e")
    if label_col:
        out = out.withColumn(label_col, sign_label(F.col(score_col)))
    return out


# --- per-track summaries ------------------------------------------------------

def label_shares(scored: DataFrame, label_col: str, group: str = "track") -> DataFrame:
    """Per group: rows and the percentage labelled Positive, Negative and
    anything else (counted as Neutral), rounded half-to-even to 2 places."""
    from chartpulse.functions.labels import NEGATIVE, POSITIVE, percentage
    counts = scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label_col) == POSITIVE).alias("_pos"),
        F.count_if(F.col(label_col) == NEGATIVE).alias("_neg"))
    n = F.col("n")
    return counts.select(
        group, "n", percentage(F.col("_pos"), n).alias("positive"),
        percentage(F.col("_neg"), n).alias("negative"),
        percentage(n - F.col("_pos") - F.col("_neg"), n).alias("neutral"))


def label_agreement(scored: DataFrame, a: str = "vader_sentiment", b: str = "textblob_sentiment",
                    group: str = "track") -> DataFrame:
    """Per group: how often two labelers agree, and agree on each polarity."""
    from chartpulse.functions.labels import NEGATIVE, POSITIVE
    agg = scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(a).eqNullSafe(F.col(b))).alias("agree"),
        F.count_if((F.col(a) == POSITIVE) & (F.col(b) == POSITIVE)).alias("both_positive"),
        F.count_if((F.col(a) == NEGATIVE) & (F.col(b) == NEGATIVE)).alias("both_negative"))
    return agg.withColumn("agree_share", (F.col("agree") / F.col("n")).cast("double"))


def author_balance(labelled: DataFrame, label_col: str = "label") -> DataFrame:
    """Per track: the mood counted by posts, and with one vote for each author.

    ``labelled`` has a row for each post about a track; posts without an
    author are left out.  An author's vote is split by the labels of their
    posts on the track.  Where a few accounts post most, the two moods differ."""
    from chartpulse.functions.labels import NEGATIVE, POSITIVE
    authors = labelled.filter(F.col("author").isNotNull()).groupBy("track", "artist", "author").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label_col) == POSITIVE).alias("positive"),
        F.count_if(F.col(label_col) == NEGATIVE).alias("negative"))
    posts = F.sum("n")
    return authors.groupBy("track", "artist").agg(
        posts.alias("posts"), F.count(F.lit(1)).alias("authors"),
        (F.sum("positive") / posts).alias("positive_share"), (F.sum("negative") / posts).alias("negative_share"),
        F.avg(F.col("positive") / F.col("n")).alias("balanced_positive"), F.avg(F.col("negative") / F.col("n")).alias("balanced_negative"),
        (F.max("n") / posts).alias("top_author_share"))


def aspect_terms(scored: DataFrame, exclude: DataFrame, k: int = 10, label_col: str = "vader_sentiment",
                 text_col: str = "processed_text") -> DataFrame:
    """The aspects of each track that posts like and dislike most.

    A term (lower-cased run of two or more word characters) counts once per
    post.  Per (track, term): ``positive_posts`` and ``negative_posts`` are
    the posts with that label containing it and ``net`` their difference.
    Terms in ``exclude`` (a ``term`` column: sentiment words, stop words),
    and the words of the track's own title and artist, are not aspects.
    ``liked`` keeps the ``k`` terms with the largest positive ``net``,
    ``disliked`` the ``k`` with the most negative, ties by term.
    """
    from chartpulse.functions.words import words
    from chartpulse.operators.classifier import terms
    own = F.array_union(words(F.col("track")), words(F.col("artist")))
    per_post = scored.select(
        "track", F.col(label_col).alias("_label"),
        F.explode(F.array_except(F.array_distinct(terms(F.col(text_col))), own)).alias("term"))
    per_post = per_post.join(exclude.select("term").distinct(), "term", "left_anti")
    counts = per_post.groupBy("track", "term").agg(
        F.count_if(F.col("_label") == "Positive").alias("positive_posts"),
        F.count_if(F.col("_label") == "Negative").alias("negative_posts"))
    counts = counts.withColumn("net", F.col("positive_posts") - F.col("negative_posts"))
    sides = counts.filter(F.col("net") != 0).withColumn(
        "aspect", F.when(F.col("net") > 0, "liked").otherwise("disliked"))
    from pyspark.sql import Window
    w = Window.partitionBy("track", "aspect").orderBy(F.abs("net").desc(), F.col("term"))
    return (sides.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= k)
            .select("track", "aspect", "pos", "term", "positive_posts", "negative_posts", "net"))
