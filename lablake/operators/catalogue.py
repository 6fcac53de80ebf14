"""One catalogue for the exam names, analytes and units of all providers.

Names are compared word by word.  Only catalogue names that share the beginning
or the end of a word with a provider's name are compared with it, and each
distinct name is compared once, however many exams carry it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lablake.functions import normalize_text, numeric_value

# What is measured: its code, the names it goes by, and how many of the first unit one of each unit is.
CATALOGUE = [
    ("sars_cov_2_pcr", ["pcr sars cov 2", "pcr covid 19", "pcr coronavirus"], {"": 1.0}),
    ("sars_cov_2_antigen", ["antigeno sars cov 2", "antigeno covid 19"], {"": 1.0}),
    ("sars_cov_2_igg", ["igg sars cov 2", "igg covid 19"], {"indice": 1.0, "": 1.0}),
    ("sars_cov_2_igm", ["igm sars cov 2", "igm covid 19"], {"indice": 1.0, "": 1.0}),
    ("glucose", ["glicose", "glicemia"], {"mg/dl": 1.0, "mmol/l": 18.016}),
    ("creatinine", ["creatinina"], {"mg/dl": 1.0, "umol/l": 0.011312}),
    ("ferritin", ["ferritina"], {"ng/ml": 1.0, "ug/l": 1.0}),
    # Fibrinogen equivalents are assumed where a provider names none.
    ("d_dimer", ["dimero d"], {"ng/ml": 1.0, "ng/ml feu": 1.0, "ug/ml": 1000.0, "ug/ml feu": 1000.0, "mg/l feu": 1000.0}),
    ("c_reactive_protein", ["proteina c reativa", "pcr ultrassensivel"], {"mg/l": 1.0, "mg/dl": 10.0}),
    ("haemoglobin", ["hemoglobina"], {"g/dl": 1.0, "g/l": 0.1}),
    ("haematocrit", ["hematocrito"], {"%": 1.0}),
    ("leukocytes", ["leucocitos"], {"/mm3": 1.0, "mil/mm3": 1000.0, "/ul": 1.0}),
    ("lymphocytes", ["linfocitos"], {"/mm3": 1.0, "mil/mm3": 1000.0, "/ul": 1.0}),
    ("platelets", ["plaquetas"], {"/mm3": 1.0, "mil/mm3": 1000.0, "/ul": 1.0}),
]
# Share of a catalogue name's letters that a provider's name must have.
LEAST_SIMILARITY = 0.85
# Words that are less alike than this are different words: igg and igm, but not ferritina and feritina.
LEAST_WORD_SIMILARITY = 0.75

SOURCE = ("de_exame", "de_analito")
_FOLDED = ("áàâãäéèêëíìîïóòôõöúùûüçñ³µμ", "aaaaaeeeeiiiiooooouuuucn3uu")


def folded(text) -> Column:
    """Lower case, without accents and extra blanks; NULL counts as empty."""
    return F.translate(F.coalesce(normalize_text(text), F.lit("")), *_FOLDED)


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(text, "[^a-z0-9]+"), lambda w: w != ""))


def _blocks(words: Column) -> Column:
    """The first and the last three letters of each word."""
    return F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(F.substring(w, 1, 3), F.concat(F.lit("-"), F.right(w, F.lit(3)))))))


def _covered(name: Column, words: Column) -> Column:
    """The share of letters of the words `name` that `words` have too, by the most similar word of each."""
    def best(word: Column) -> Column:
        alike = F.transform(words, lambda w: 1 - F.levenshtein(word, w) / F.greatest(F.length(word), F.length(w)))
        most = F.coalesce(F.array_max(alike), F.lit(0.0))
        return F.when(most >= LEAST_WORD_SIMILARITY, most).otherwise(0.0) * F.length(word)

    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    return total(F.transform(name, best)) / total(F.transform(name, lambda w: F.length(w).cast("double")))


def matched_names(names: DataFrame) -> DataFrame:
    """(de_exame, de_analito, code, similarity) for each distinct pair of names that the catalogue has.

    The words of both names count together, since either may be as general as
    "blood count" or "result".  Where several entries are equally similar, that
    which is more similar to the analyte is taken, then that with the longer name.
    """
    known = names.sparkSession.createDataFrame([(code, name) for code, known, _ in CATALOGUE for name in known], "code string, name string") \
        .withColumn("name", _words(F.col("name"))).withColumn("block", F.explode(_blocks(F.col("name"))))
    analyte, both = _words(folded("de_analito")), _words(F.concat_ws(" ", folded("de_exame"), folded("de_analito")))
    candidates = names.select(*SOURCE).distinct().select(*SOURCE, analyte.alias("analyte"), both.alias("words")) \
        .withColumn("block", F.explode(_blocks(F.col("words")))).join(known, "block") \
        .select(*SOURCE, "analyte", "words", "code", "name").distinct()
    order = F.struct(_covered(F.col("name"), F.col("words")).alias("similarity"), _covered(F.col("name"), F.col("analyte")).alias("by_analyte"),
                     F.length(F.concat_ws("", "name")).alias("letters"), "code")
    return candidates.groupBy(*SOURCE).agg(F.max(order).alias("best")).where(F.col("best.similarity") >= LEAST_SIMILARITY) \
        .select(*SOURCE, "best.code", "best.similarity")


def _units(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(code, given, next(iter(units)), factor) for code, _, units in CATALOGUE for given, factor in units.items()],
                                 "code string, given string, unit string, factor double")


def harmonized(exams: DataFrame) -> DataFrame:
    """What each provider's names and units mean: a row per (id_entidade, de_exame, de_analito, cd_unidade).

    code and similarity are NULL for names that the catalogue lacks.  unit is
    the catalogue's unit and factor turns results into it; both are NULL where
    the provider's unit doesn't fit what is measured.  rows counts the exams,
    numeric_rows those with a plain number, and mean_value is their mean in the
    catalogue's unit.
    """
    value = numeric_value(normalize_text("de_resultado"))
    names = exams.groupBy("id_entidade", *SOURCE, "cd_unidade").agg(
        F.count(F.lit(1)).alias("rows"), F.count(value).alias("numeric_rows"), F.avg(value).alias("mean")).alias("n")
    matched = matched_names(exams).alias("m")
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"m.{c}")) for c in SOURCE]
    named = names.join(matched, same[0] & same[1], "left").select("n.*", "code", "similarity").withColumn("given", folded("cd_unidade"))
    return named.join(_units(exams.sparkSession), ["code", "given"], "left").select(
        "id_entidade", *SOURCE, "cd_unidade", "code", "similarity", "unit", "factor", "rows", "numeric_rows",
        (F.col("mean") * F.col("factor")).alias("mean_value"))
