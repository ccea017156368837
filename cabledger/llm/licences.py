"""Detect the licences that documents declare.

A sparse logistic regression over paragraph word n-grams scores each licence family, and "unknown"
for any other licence, against "none". It is trained on notices, non-declaring mentions and full
licence texts, whose clauses cite other licences without declaring them. Probabilities are
calibrated on held-out wordings and families. A predicted family is accepted only if a template
confirms it: the paragraph contains one of the family's names, or most of one of its grant clauses.

Text extraction drops line breaks, so each sentence is treated as a paragraph, and matching ignores
case and whitespace. Inference uses only Spark's built-in functions, with the model embedded in the
expressions as literals.
"""

from __future__ import annotations

import json
import operator
import zlib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    crc32,
    exists,
    exp,
    explode,
    expr,
    from_json,
    get,
    greatest,
    lit,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from cabledger.llm.licence_notices import (
    build_calibration_examples,
    build_training_examples,
    load_licence_texts,
)
from cabledger.llm.licence_templates import (
    CUE_KEYWORDS,
    GRANT_PATTERN,
    NAME_PATTERNS,
    NO_LICENCE,
    PROPRIETARY,
    UNKNOWN,
    GRANT_CLAUSES,
)
from cabledger.workspace import stored_briefly

FAMILIES = tuple(sorted({*dict(NAME_PATTERNS), *GRANT_CLAUSES}))
CLASSES = (NO_LICENCE, *FAMILIES)
# Score long paragraphs in sliding windows of two strides so unrelated text can't dilute a notice.
WINDOW_STRIDE = 40

_PARAGRAPH_BREAK = r"""[.!?]["')\]]?\s+"""
_VERSION = r"(?:version |v ?)?\d[\d ]*"
_TEMPERATURES = (0.5, 0.7, 0.85, 1.0, 1.2, 1.4, 2.0, 3.0)
_WEIGHT_BUCKETS = 256

Templates = Mapping[str, Sequence[Sequence[str]]]


def _json_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns, exploding a one-element array so the optimiser can't inline them at each use."""
    for name, value in columns.items():
        df = df.withColumn(name, explode(array(value)))
    return df


def _filter_by_cue_keywords(df: DataFrame) -> DataFrame:
    lower = col("lower")
    matches = (
        lower.contains(cue) if cue.isalpha() else lower.rlike(cue)
        for cue in CUE_KEYWORDS
    )
    return (
        _with_columns_no_inline(df, lower=F.lower("text"))
        .filter(reduce(operator.or_, matches))
        .drop("lower")
    )


def _extract_candidate_paragraphs(docs: DataFrame, key_col: str) -> DataFrame:
    """Return the numbered paragraphs that contain a cue keyword, with their document's ``key_col``."""
    paragraphs = posexplode(split("text", _PARAGRAPH_BREAK)).alias("paragraph", "text")
    return _filter_by_cue_keywords(
        _filter_by_cue_keywords(docs.select(key_col, "text")).select(
            key_col, paragraphs
        )
    )


def _with_words(df: DataFrame) -> DataFrame:
    """Tokenize ``text`` into ``words``, mapping licence names to "@<family>" and versions to "#"."""
    normalized = regexp_replace(
        expr("concat(' ', lower(text), ' ')"), r"[^\p{L}\p{N}]+", " "
    )
    normalized = replace(normalized, lit("licenc"), lit("licens"))
    for token, pattern in [
        *((f"@{family}", regex) for family, regex in NAME_PATTERNS),
        ("#", _VERSION),
    ]:
        normalized = regexp_replace(normalized, f"(?<= )(?:{pattern})(?= )", token)
    return _with_columns_no_inline(df, words=array_remove(split(normalized, " "), ""))


def _ngrams_sql(words_col: str, n: int) -> str:
    """Return a SQL expression for the word n-grams of ``words_col``."""
    starts = f"slice({words_col}, 1, greatest(size({words_col}) - {n - 1}, 0))"
    return f"transform({starts}, (word, at) -> array_join(slice({words_col}, at + 1, {n}), ' '))"


def _with_ngrams(df: DataFrame) -> DataFrame:
    """Add ``grams``, the distinct n-gram features of each window of ``words``.

    The features are the licence name tokens plus the 1- to 3-grams of the words padded with "^" and
    "$". Names are masked as "@" in the n-grams, so a learned phrasing generalises to all families.
    """
    starts = f"sequence(1, greatest(size(words) - {WINDOW_STRIDE}, 1), {WINDOW_STRIDE})"
    padded = "concat(array('^'), words, array('$'))"
    ngrams = ", ".join(_ngrams_sql("own", n) for n in (2, 3))
    return _with_columns_no_inline(
        df,
        ended=expr(padded),
        windows=expr(
            f"transform({starts}, start -> slice(ended, start, {2 * WINDOW_STRIDE + 2}))"
        ),
        masked=expr(
            "transform(windows, own -> transform(own, w -> if(w LIKE '@%', '@', w)))"
        ),
        grams=expr(
            f"zip_with(windows, masked, (named, own) -> array_distinct(concat(named, own, {ngrams})))"
        ),
    ).drop("ended", "windows", "masked")


def _template_match_score(templates: Templates, family: Column) -> Column:
    """Return 1 if ``words`` names the family, else the best template bigram coverage by ``pairs``."""
    coverages = transform(
        try_element_at(
            _json_literal(templates, "map<string, array<array<string>>>"), family
        ),
        lambda template: size(array_intersect(template, "pairs")) / size(template),
    )
    has_name = array_contains("words", concat(lit("@"), family))
    return when(has_name, 1.0).otherwise(coalesce(array_max(coverages), lit(0.0)))


def _with_bigrams(df: DataFrame) -> DataFrame:
    return _with_columns_no_inline(
        df, pairs=array_distinct(expr(_ngrams_sql("words", 2)))
    )


@dataclass(frozen=True)
class LicenceModel:
    """Intercepts and n-gram weights for the calibrated log-odds of ``FAMILIES`` against "none".

    ``templates`` holds the bigrams of each family's grant clauses.
    """

    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Templates

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON to a new directory."""
        spark.range(0, 1, 1, 1).select(lit(json.dumps(asdict(self)))).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LicenceModel:
        return cls(**json.loads(spark.read.text(path).first().value))

    def log_odds(self, grams: Column) -> Column:
        """Return each family's maximum log-odds over all windows."""
        # Spark map lookups are linear scans, so hash the weights into many small maps.
        buckets = [{} for _ in range(_WEIGHT_BUCKETS)]
        for gram, weights in self.weights.items():
            buckets[zlib.crc32(gram.encode()) % _WEIGHT_BUCKETS][gram] = weights
        weight_table = _json_literal(buckets, "array<map<string, array<double>>>")

        def lookup_weights(gram: Column) -> Column:
            return get(weight_table, (crc32(gram) % _WEIGHT_BUCKETS).cast("int"))[gram]

        def score_window(window: Column) -> Column:
            return aggregate(
                array_compact(transform(window, lookup_weights)),
                _json_literal(self.intercepts, "array<double>"),
                lambda acc, weights: zip_with(acc, weights, lambda a, b: a + b),
            )

        return aggregate(
            grams,
            _json_literal([], "array<double>"),
            lambda acc, window: zip_with(
                acc, score_window(window), lambda a, b: greatest(a, b)
            ),
        )


def _examples_to_df(
    spark: SparkSession, examples: Sequence[tuple[str, str]]
) -> DataFrame:
    df = spark.range(0, 1, 1, 1).select(
        explode(_json_literal(examples, "array<array<string>>"))
    )
    return df.selectExpr("col[0] AS family", "col[1] AS text")


def _build_templates(spark: SparkSession) -> Templates:
    clauses = _examples_to_df(
        spark,
        [(family, text) for family, texts in GRANT_CLAUSES.items() for text in texts],
    )
    templates = defaultdict(list)
    for row in _with_bigrams(_with_words(clauses)).collect():
        templates[row.family].append(row.pairs)
    return dict(templates)


def _build_clause_examples(spark: SparkSession, templates: Templates) -> DataFrame:
    """Build tokenized training examples from the paragraphs of the full licence texts.

    The title and the grant clause are labelled with the family, and other paragraphs with "none".
    Positives and hard negatives (paragraphs that cite another licence) are oversampled. Other
    mentions of a text's own family are dropped, since either label would be correct.
    """
    family = col("family")
    family_token = concat(lit("@"), "family")
    cites_other = exists(
        "words", lambda word: word.startswith("@") & (word != family_token)
    )
    has_name = array_contains("words", family_token)
    is_grant = _template_match_score(templates, family) == 1
    reserves_rights = _template_match_score(templates, lit(PROPRIETARY)) == 1
    is_declaration = when(has_name, col("paragraph") == 0).otherwise(is_grant)
    clauses = _with_bigrams(
        _with_words(
            _extract_candidate_paragraphs(
                _examples_to_df(spark, load_licence_texts()), "family"
            )
        )
    )
    copies = explode(
        sequence(lit(1), when(is_declaration | cites_other, 8).otherwise(1))
    )
    examples = clauses.filter(
        is_declaration | cites_other | ~(has_name | reserves_rights)
    ).withColumn("copy", copies)
    return examples.select(
        "words", when(is_declaration, family).otherwise(NO_LICENCE).alias("family")
    )


def _build_labelled_examples(
    spark: SparkSession, templates: Templates, extra_examples: DataFrame | None
) -> DataFrame:
    """Return ``label``, ``calibrating`` and ``grams`` per window (only the first for positives)."""
    training = _examples_to_df(spark, build_training_examples())
    if extra_examples is not None:
        training = training.union(extra_examples.select("family", "text").dropna())
    sentences = training.withColumn("calibrating", lit(False)).union(
        _examples_to_df(spark, build_calibration_examples()).withColumn(
            "calibrating", lit(True)
        )
    )
    clauses = _build_clause_examples(spark, templates).selectExpr(
        "family", "false AS calibrating", "words"
    )
    examples = _with_ngrams(
        _with_words(sentences).select(*clauses.columns).union(clauses)
    ).select(
        (array_position(lit(list(CLASSES)), col("family")) - 1).alias("label"),
        "calibrating",
        posexplode("grams").alias("window", "grams"),
    )
    # The dataset is small, and a single sorted partition makes training deterministic.
    valid_examples = examples.filter("label = 0 OR label > 0 AND window = 0").drop(
        "window"
    )
    return valid_examples.repartition(1).sortWithinPartitions(
        xxhash64(*valid_examples.columns)
    )


def _fit_temperature(predictions: DataFrame) -> float:
    """Return the softmax temperature from ``_TEMPERATURES`` that minimises the log loss."""
    margins = predictions.select(
        "label", vector_to_array("rawPrediction").alias("margins")
    )
    loss_sql = "avg(ln(aggregate(margins, 0D, (sum, m) -> sum + exp((m - margins[label]) / {}))))"
    losses = margins.selectExpr(*map(loss_sql.format, _TEMPERATURES)).first()
    return min(zip(losses, _TEMPERATURES))[1]


def fit_licence_model(
    spark: SparkSession,
    extra_examples: DataFrame | None = None,
    reg_param: float = 1e-4,
) -> LicenceModel:
    """Train on the bundled examples and optional ``extra_examples`` (``family``, ``text``).

    Extra examples are sentences hand-labelled with one of ``CLASSES``; rows with another label or a
    null are ignored. Every n-gram that occurs in several examples is a feature, and regularisation
    (``reg_param``) zeroes most weights. Training uses no corpus, so a saved model works for any.
    """
    templates = _build_templates(spark)
    with stored_briefly(
        _build_labelled_examples(spark, templates, extra_examples)
    ) as examples:
        training = examples.filter("NOT calibrating")
        vectorizer = CountVectorizer(
            inputCol="grams",
            outputCol="features",
            vocabSize=2**31 - 1,
            minDF=6,
            binary=True,
        ).fit(training)
        classifier = LogisticRegression(
            regParam=reg_param,
            elasticNetParam=0.5,
            standardization=False,
            maxIter=80,
            tol=1e-5,
        ).fit(vectorizer.transform(training))
        calibration = vectorizer.transform(examples.filter("calibrating"))
        temperature = _fit_temperature(classifier.transform(calibration))

    def to_log_odds(margins: Sequence[float]) -> list[float]:
        return [
            round(float(margin - margins[0]) / temperature, 5) for margin in margins[1:]
        ]

    coefficients = zip(
        vectorizer.vocabulary,
        map(to_log_odds, classifier.coefficientMatrix.toArray().T),
    )
    weights = {gram: values for gram, values in sorted(coefficients) if any(values)}
    return LicenceModel(
        to_log_odds(classifier.interceptVector.toArray()), weights, templates
    )


def find_notices(
    docs: DataFrame,
    model: LicenceModel,
    min_confidence: float = 0.5,
    min_match: float = 0.75,
) -> DataFrame:
    """Return one row for each licence that a paragraph declares.

    Each row has ``doc_id``, the zero-based ``paragraph`` index, its ``text``, and the ``predicted``
    family with its ``confidence`` and ``template_match``. If both meet their thresholds, the row is
    ``confirmed`` and ``licence`` is that family. A paragraph with no confirmed family that mentions
    a licence or permission and has a confidence of at least 0.5 yields one row for its top family,
    with ties broken alphabetically and ``licence`` set to "unknown".

    Null and empty texts yield no notices, and long texts are not truncated. Duplicate rows and null
    ids pass through. Empty input gives an empty result, and other columns are ignored. No shuffle
    is required.
    """
    paragraphs = _with_ngrams(
        _with_words(_extract_candidate_paragraphs(docs, "doc_id"))
    )
    scored = _with_columns_no_inline(paragraphs, odds=model.log_odds(col("grams")))
    prefilter_threshold = min(min_confidence, 0.5)
    candidates = scored.filter(1 / (1 + exp(-array_max("odds"))) >= prefilter_threshold)

    def build_prediction(family: Column, log_odds: Column) -> Column:
        confidence = (1 / (1 + exp(-log_odds))).alias("confidence")
        match = _template_match_score(model.templates, family).alias("template_match")
        return struct(
            (-log_odds).alias("rank"), family.alias("predicted"), confidence, match
        )

    def meets_thresholds(prediction: Column) -> Column:
        return (prediction.confidence >= min_confidence) & (
            prediction.template_match >= min_match
        )

    predictions = zip_with(lit(list(FAMILIES)), "odds", build_prediction)
    accepted = when(
        exists("verdicts", meets_thresholds), F.filter("verdicts", meets_thresholds)
    )
    notices = _with_columns_no_inline(
        _with_bigrams(candidates), verdicts=predictions
    ).withColumn("verdict", explode(accepted.otherwise(array(array_min("verdicts")))))
    is_confirmed = meets_thresholds(col("verdict"))
    is_likely_grant = (col("verdict.confidence") >= 0.5) & col("text").rlike(
        GRANT_PATTERN
    )
    return notices.filter(is_confirmed | is_likely_grant).select(
        "doc_id",
        "paragraph",
        "text",
        *(col("verdict")[name].alias(name) for name in ("predicted", "confidence")),
        col("verdict.template_match"),
        is_confirmed.alias("confirmed"),
        when(is_confirmed, col("verdict.predicted"))
        .otherwise(UNKNOWN)
        .alias("licence"),
    )


def licences_per_document(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """Aggregate notices into a ``licence`` and sorted ``families`` for each row's ``doc_id``.

    ``families`` lists the confirmed, non-proprietary families. If there are none, it falls back to
    "unknown" for an unconfirmed grant, then to "proprietary" if all rights are reserved.
    ``licence`` is the single family, "multiple" or "none". Duplicate notices or rows don't affect a
    document's result. The join is null-safe, so rows with the same id, null included, share notices.
    """
    is_proprietary = f"predicted = '{PROPRIETARY}'"
    notices_by_doc = notices.groupBy(col("doc_id").alias("owner")).agg(
        expr(
            f"collect_set(licence) FILTER (WHERE confirmed AND NOT {is_proprietary}) AS granted"
        ),
        expr(f"bool_or(NOT {is_proprietary}) AS grants"),
        expr(f"bool_or(confirmed AND {is_proprietary}) AS reserves"),
    )
    families = (
        when(size("granted") > 0, sort_array("granted"))
        .when(col("grants"), lit([UNKNOWN]))
        .when(col("reserves"), lit([PROPRIETARY]))
        .otherwise(array())
    )
    single_licence = coalesce(get("families", 0), lit(NO_LICENCE))
    return (
        docs.select("doc_id")
        .join(notices_by_doc, expr("doc_id <=> owner"), "left")
        .withColumn("families", families)
        .withColumn(
            "licence", when(size("families") > 1, "multiple").otherwise(single_licence)
        )
        .select("doc_id", "licence", "families")
    )
