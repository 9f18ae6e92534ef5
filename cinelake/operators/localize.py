"""Translation state, reuse of earlier translations, and the character budget of a paid fallback.

Backends are pluggable. A detector is a function from a column name to a language-code Column. A
translator maps a DataFrame of distinct texts (column ``text``) to ``(text, translated)``; the
state step sends it only the distinct texts of eligible rows, once each, and joins the results
back on the text, so a backend that calls a service is never asked twice for the same text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.functions.nested import sql_text

Detector = Callable[[str], Column]
Translator = Callable[[DataFrame], DataFrame]

#: The localized texts of a title: source and target column of each.
TITLE_TEXTS = {"overview": ("overview_en", "overview_pt"), "tagline": ("tagline", "tagline_pt"), "keywords": ("keywords", "keywords_pt")}


def prefix_detector(prefix: str = "[PT] ", marked: str = "pt", other: str = "en") -> Detector:
    """Detector that answers ``marked`` for text starting with ``prefix``, ``other`` for any other
    non-empty text and NULL for NULL or empty text (a deterministic stand-in backend)."""

    def detect(column: str) -> Column:
        return F.expr(
            f"CASE WHEN {column} IS NULL OR {column} = '' THEN NULL "
            f"WHEN startswith({column}, {sql_text(prefix)}) THEN {sql_text(marked)} ELSE {sql_text(other)} END"
        )

    return detect


def column_translator(fn: Callable[[Column], Column]) -> Translator:
    """Translator from a Column function (runs inside Spark, no Python)."""

    def translate(texts: DataFrame) -> DataFrame:
        return texts.select("text", fn(F.col("text")).alias("translated"))

    return translate


def prefix_translator(prefix: str = "[PT] ") -> Translator:
    """Stand-in translator: ``prefix + text``."""
    return column_translator(lambda c: F.concat(F.lit(prefix), c))


def pandas_translator(fn: Callable[[pd.Series], pd.Series]) -> Translator:
    """Translator from a vectorised pandas function, run on Arrow batches with ``mapInPandas``."""

    def batches(it):
        for pdf in it:
            yield pd.DataFrame({"text": pdf["text"], "translated": fn(pdf["text"])})

    def translate(texts: DataFrame) -> DataFrame:
        return texts.mapInPandas(batches, "text string, translated string")

    return translate


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


def resolve_translation(
    df: DataFrame,
    source: str,
    target: str,
    detect: Detector,
    translate: Translator,
    attempts: str = "attempts",
    source_lang: str = "source_lang",
    target_lang: str = "target_lang",
    language: str = "pt",
    max_attempts: int = 3,
) -> DataFrame:
    """Advance each row's translation state by one run.

    1. ``attempts`` defaults to 0; missing source and target languages are detected.
    2. An empty target whose source is already in ``language`` copies the source (no attempt).
    3. Eligible rows (non-empty source, target language not ``language``, attempts below the cap)
       get the translated source, one more attempt and a fresh target-language detection.
    4. ``needs_translation``: non-empty source and target language still not ``language``.

    Adds ``eligible`` and ``needs_translation``. Only eligible rows' distinct texts are translated.
    """
    cols = set(df.columns)
    out = df
    if attempts not in cols:
        out = out.withColumn(attempts, F.lit(0))
    out = out.withColumn(attempts, F.coalesce(F.col(attempts), F.lit(0)).cast("int"))
    for lang_col, text_col in ((source_lang, source), (target_lang, target)):
        detected = detect(text_col)
        out = out.withColumn(lang_col, F.coalesce(F.col(lang_col), detected) if lang_col in cols else detected)
    out = out.withColumn("_copy", _empty(F.col(target)) & F.coalesce(F.col(source_lang) == language, F.lit(False)))
    out = out.withColumn(target, F.when(F.col("_copy"), F.col(source)).otherwise(F.col(target)))
    out = out.withColumn(target_lang, F.when(F.col("_copy"), F.lit(language)).otherwise(F.col(target_lang))).drop("_copy")
    has_source = ~_empty(F.col(source))
    not_done = ~F.coalesce(F.col(target_lang) == language, F.lit(False))
    out = out.withColumn("eligible", F.coalesce(has_source & not_done & (F.col(attempts) < max_attempts), F.lit(False)))

    texts = out.where("eligible").select(F.col(source).alias("text")).distinct()
    done = translate(texts).withColumnRenamed("text", "_src")
    # Rows without a text to translate get keys of their own, so that they do not meet in one task.
    out = out.withColumn("_text", F.when(F.col("eligible"), F.col(source)).otherwise(F.concat(F.lit("\0"), F.monotonically_increasing_id())))
    out = out.join(done, out["_text"] == done["_src"], "left")
    out = out.withColumn(target, F.when(F.col("eligible"), F.col("translated")).otherwise(F.col(target)))
    out = out.withColumn(attempts, F.when(F.col("eligible"), F.col(attempts) + 1).otherwise(F.col(attempts)))
    out = out.withColumn(target_lang, F.when(F.col("eligible"), detect(target)).otherwise(F.col(target_lang)))
    needs = has_source & ~F.coalesce(F.col(target_lang) == language, F.lit(False))
    return out.withColumn("needs_translation", F.coalesce(needs, F.lit(False))).drop("_src", "_text", "translated")


def reuse_translation(current: DataFrame, previous: DataFrame, key: Sequence[str], source: str, target: str) -> DataFrame:
    """Fill empty targets from the previous run when the source is unchanged.

    A row takes the previous target when its own target is empty, its source is non-empty and equal
    (exactly) to the previous source, and the previous target is non-empty. Adds ``reused``.
    """
    key = list(key)
    prev = previous.select(*key, F.col(source).alias("_prev_source"), F.col(target).alias("_prev_target"))
    j = current.join(prev, key, "left")
    ok = (
        _empty(F.col(target))
        & ~_empty(F.col(source))
        & (F.col("_prev_source") == F.col(source))
        & ~_empty(F.col("_prev_target"))
    )
    j = j.withColumn("reused", F.coalesce(ok, F.lit(False)))
    return j.withColumn(target, F.when(F.col("reused"), F.col("_prev_target")).otherwise(F.col(target))).drop("_prev_source", "_prev_target")


def localize_texts(rows: DataFrame, detect: Detector, translate: Translator, previous: DataFrame | None = None, key: Sequence[str] = ("media_type", "id")) -> DataFrame:
    """``rows`` (one per ``key``) with the target columns of ``TITLE_TEXTS`` filled.

    A target that ``rows`` bring along is kept. A missing one is taken from ``previous`` where the source has not
    changed, else translated. Targets marked as still needing a translation count as missing. All fields go through one
    translation run, so a text that stands in several rows or fields is translated once. Attempts stored in ``rows``
    count on. Adds ``*_translation_attempts``, ``*_needs_translation`` and ``*_reused``, and ``texts_sent``.
    """
    key = list(key)

    def stacked(df: DataFrame) -> DataFrame:
        def known(column: str, kind: str) -> Column:
            return (F.col(column) if column in df.columns else F.lit(None)).cast(kind)

        texts = [
            F.struct(
                F.lit(field).alias("field"),
                F.col(source).alias("source"),
                F.when(~F.coalesce(known(f"{field}_needs_translation", "boolean"), F.lit(False)), known(target, "string")).alias("target"),
                known(f"{field}_translation_attempts", "int").alias("attempts"),
            )
            for field, (source, target) in TITLE_TEXTS.items()
        ]
        return df.select(*key, F.explode(F.array(*texts)).alias("_t")).select(*key, "_t.*")

    texts = stacked(rows)
    if previous is None:
        texts = texts.withColumn("reused", F.lit(False))
    else:
        texts = reuse_translation(texts, stacked(previous), [*key, "field"], "source", "target")
    texts = texts.withColumn("target_lang", F.when(~_empty(F.col("target")), F.lit("pt")))
    done = resolve_translation(texts, "source", "target", detect, translate)
    found = {"texts_sent": F.count_if("eligible").alias("texts_sent")}
    for field, (_, target) in TITLE_TEXTS.items():
        names = {"target": target, "attempts": f"{field}_translation_attempts", "needs_translation": f"{field}_needs_translation", "reused": f"{field}_reused"}
        found |= {name: F.max(F.when(F.col("field") == field, F.col(value))).alias(name) for value, name in names.items()}
    return rows.drop(*found).join(done.groupBy(*key).agg(*found.values()), key, "left")


def localize_names(dimension: DataFrame, detect: Detector, translate: Translator) -> DataFrame:
    """``dimension`` with ``name_pt`` filled from ``english_name``; names already known are kept as they are."""
    known = F.coalesce(F.length("name_pt") > 0, F.lit(False))
    rows = dimension.withColumn("_source", F.when(~known, F.col("english_name"))).withColumn("_target", F.lit(None).cast("string"))
    done = resolve_translation(rows, "_source", "_target", detect, translate, attempts="name_translation_attempts")
    return done.withColumn("name_pt", F.when(known, F.col("name_pt")).otherwise(F.col("_target"))).select(*dimension.columns)


def within_budget(df: DataFrame, scope: str, key: str, cost: str, budget: int = 6000) -> DataFrame:
    """Rows admitted to a paid fallback while the character budget of their scope lasts.

    Per scope, rows are taken in ``key`` order; a row is admitted when its cost fits the remaining
    budget, which then shrinks; a row that does not fit spends nothing. The scan is exact but only
    needs the first ``budget // c`` rows of each cost ``c`` (later ones can never fit), so each
    scope's scan holds a bounded number of rows however large the input is.
    """
    fits = df.where((F.col(cost) > 0) & (F.col(cost) <= budget))
    w = Window.partitionBy(scope, cost).orderBy(key)
    # ``budget // cost <= budget``: the literal bound lets Spark cut each (scope, cost) group to at most
    # ``budget`` rows before the shuffle, so a common text length never lands whole in one task.
    keep = (F.col("_k") <= F.lit(budget)) & (F.col("_k") <= F.floor(F.lit(budget) / F.col(cost)))
    bounded = fits.withColumn("_k", F.row_number().over(w)).where(keep).drop("_k")
    schema = T.StructType(
        [bounded.schema[scope], bounded.schema[key], T.StructField(cost, T.IntegerType()), T.StructField("remaining", T.IntegerType())]
    )

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(key, kind="stable")
        remaining = budget
        keep_key, keep_cost, keep_rem = [], [], []
        for k, c in zip(pdf[key].tolist(), pdf[cost].tolist()):
            if c <= remaining:
                remaining -= c
                keep_key.append(k)
                keep_cost.append(c)
                keep_rem.append(remaining)
        return pd.DataFrame({scope: pdf[scope].iloc[:1].tolist() * len(keep_key), key: keep_key, cost: keep_cost, "remaining": keep_rem})

    return bounded.select(scope, key, F.col(cost).cast("int").alias(cost)).groupBy(scope).applyInPandas(scan, schema)


def with_fallback(
    texts: DataFrame,
    key: str,
    primary: Translator,
    fallback: Translator,
    budget: int = 6000,
    over_budget: str = "original",
    scope: str | None = None,
) -> DataFrame:
    """Translate the ``text`` of every row with ``primary``; rows it failed on go to ``fallback``.

    The primary failed when it returned NULL, or returned a non-empty text unchanged. Failed rows
    reach the fallback (a paid service) in ``key`` order while the character ``budget`` of their ``scope`` lasts;
    a text that does not fit spends nothing and later shorter texts may still fit. Texts over the
    budget keep their original (``over_budget="original"``) or become NULL (``"null"``). Either service gets each
    distinct text once.

    Adds ``translated``, ``backend`` (``primary``, ``fallback`` or ``none``) and ``spent``, the characters paid for.
    """
    rows = texts if scope else texts.withColumn("_scope", F.lit("run"))
    scope = scope or "_scope"
    scored = rows.join(primary(rows.select("text").distinct()), "text", "left")
    failed = F.col("translated").isNull() | ((F.col("translated") == F.col("text")) & (F.length("text") > 0))
    scored = scored.withColumn("_cost", F.when(failed, F.length("text")).cast("int")).checkpoint(eager=True)
    admitted = within_budget(scored.where("_cost is not null"), scope, key, "_cost", budget).select(scope, key, F.lit(True).alias("_paid"))
    scored = scored.join(admitted, [scope, key], "left").withColumn("_paid", F.coalesce("_paid", F.lit(False)))
    second = fallback(scored.where("_paid").select("text").distinct()).select(F.col("text").alias("_sent"), F.col("translated").alias("_second"))
    # Only paid rows have a text to look up.
    out = scored.join(second, F.when(F.col("_paid"), F.col("text")) == F.col("_sent"), "left")
    left = F.col("text") if over_budget == "original" else F.lit(None).cast("string")
    backend = F.when(F.col("_cost").isNull(), F.lit("primary")).when(F.col("_paid"), F.lit("fallback")).otherwise(F.lit("none"))
    return out.select(
        *texts.columns,
        F.when(F.col("_cost").isNull(), F.col("translated")).when(F.col("_paid"), F.col("_second")).otherwise(left).alias("translated"),
        backend.alias("backend"),
        F.when(F.col("_paid"), F.col("_cost")).otherwise(0).alias("spent"),
    )
