"""Queries that load, train and evaluate language profiles."""

from pyspark.sql import DataFrame, SparkSession

from scanloom.operators.profiles import PROFILE_COLUMNS
from scanloom.plans import profile_training
from scanloom.queries.shared_sql import (
    INSTALLED_PROFILES_SQL,
    grams_sql,
    scores_sql,
    trained_sql,
)
from scanloom.queries.site import load_installed_profiles, load_site_languages
from scanloom.reports import languages as reports
from scanloom.scratch import new_scratch_path
from scanloom.sources import profiles as profile_files
from scanloom.sources.tables import read_repartitioned, read_table

_SAMPLE_GRAMS_SQL = grams_sql(
    "SELECT lang AS id, text FROM language_samples WHERE lang IS NOT NULL"
)


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "language_samples")


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the installed profiles as one row per language and n-gram. Skipped files are logged with the reason."""
    files = read_table(spark, data_dir, "profile_files")
    profile_files.log_skipped_files(files)
    return profile_files.parse_profiles(files).select(*PROFILE_COLUMNS)


LOAD_PROFILES_SQL = f"WITH {INSTALLED_PROFILES_SQL} SELECT * FROM installed"


def train_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train profiles on the labelled corpus and publish them as files."""
    trained_profiles = profile_training.train_and_publish(
        _read_samples(spark, data_dir), new_scratch_path(spark, "profiles")
    )
    return trained_profiles.select(*PROFILE_COLUMNS)


TRAIN_PROFILES_SQL = trained_sql("SELECT * FROM language_samples")


def update_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the labelled corpus to the installed profiles and publish the result as a new set of files."""
    installed_files = read_table(spark, data_dir, "profile_files")
    updated_profiles = profile_training.update_and_publish(
        installed_files,
        _read_samples(spark, data_dir),
        new_scratch_path(spark, "profiles"),
    )
    return updated_profiles.select(*PROFILE_COLUMNS, "is_new")


UPDATE_PROFILES_SQL = f"""
WITH {INSTALLED_PROFILES_SQL},
added AS (SELECT id AS lang, gram, freq FROM ({_SAMPLE_GRAMS_SQL})),
totals AS (
    SELECT lang, n, sum(part)::BIGINT AS total
    FROM (SELECT lang, unnest([1, 2, 3]) AS n, unnest(n_words) AS part FROM installed_files
          UNION ALL SELECT lang, length(gram), freq FROM added)
    GROUP BY ALL),
merged AS (
    SELECT lang, gram, coalesce(installed.freq, 0) + coalesce(added.freq, 0) AS freq, installed.freq IS NULL AS is_new
    FROM installed FULL JOIN added USING (lang, gram))
SELECT merged.lang, gram, own.n::INT AS n, freq, own.total, is_new
FROM merged
JOIN totals own ON own.lang = merged.lang AND own.n = length(gram)
JOIN totals letters ON letters.lang = merged.lang AND letters.n = 1
WHERE freq * 10000 > letters.total"""


def adapt_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-train for three rounds on high-confidence archive texts; return each text's label before and after."""
    texts = read_table(spark, data_dir, "page_texts")
    return profile_training.adapt_and_publish(
        _read_samples(spark, data_dir), texts, new_scratch_path(spark, "profiles")
    )


def evaluate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix on a 20% holdout of the corpus, using profiles trained on the rest."""
    return profile_training.confusion_matrix(_read_samples(spark, data_dir))


EVALUATE_PROFILES_SQL = f"""
WITH held_out AS (SELECT sample_id AS id, lang AS given, text FROM language_samples WHERE sample_id % 5 = 0),
trained AS ({trained_sql("SELECT * FROM language_samples WHERE sample_id % 5 <> 0")}),
best AS (SELECT id, lang AS label FROM ({scores_sql("SELECT * FROM held_out", "trained")}) WHERE position = 1)
SELECT given AS lang, coalesce(label, 'und') AS predicted, count(*) AS samples,
       count(*) / sum(count(*)) OVER (PARTITION BY given) AS share
FROM held_out LEFT JOIN best USING (id) WHERE given IS NOT NULL GROUP BY 1, 2"""


def tune_profile_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five-fold cross-validation accuracy against profile size at four pruning thresholds."""
    return profile_training.cross_validate_pruning(_read_samples(spark, data_dir))


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each language for a profile, code mapping, supported flag and pack, and count its training samples."""
    profiles = load_installed_profiles(spark, data_dir)
    samples = read_table(spark, data_dir, "language_samples")
    return reports.profile_coverage(
        profiles, samples, load_site_languages(spark, data_dir)
    )


PROFILE_COVERAGE_SQL = f"""
WITH {INSTALLED_PROFILES_SQL},
labels AS (
    SELECT lang AS label FROM installed UNION SELECT lang FROM language_samples WHERE lang IS NOT NULL
    UNION SELECT iso1 FROM language_codes WHERE supported)
SELECT label AS lang, iso3, (SELECT count(*) FROM installed WHERE installed.lang = label) AS grams,
       (SELECT count(*) FROM language_samples WHERE language_samples.lang = label) AS samples,
       CASE WHEN iso3 IS NULL THEN 'unmapped' WHEN NOT supported THEN 'unsupported' WHEN code IS NULL THEN 'no_pack'
            WHEN label NOT IN (SELECT lang FROM installed) THEN 'no_profile' ELSE 'ready' END AS status
FROM labels LEFT JOIN language_codes ON label = iso1 LEFT JOIN language_packs ON iso3 = code"""


def approx_frequent_grams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the archive's most frequent trigrams per language pack, and flag those present in its profile."""
    texts = read_table(spark, data_dir, "page_texts")
    codes = read_table(spark, data_dir, "language_codes")
    return reports.frequent_trigrams(
        texts, load_installed_profiles(spark, data_dir), codes
    )


APPROX_FREQUENT_GRAMS_SQL = f"""
WITH {INSTALLED_PROFILES_SQL},
counts AS ({grams_sql("SELECT language AS id, text FROM (SELECT DISTINCT * FROM page_texts)")}),
known AS (SELECT DISTINCT iso3 AS id, gram, true AS found FROM installed JOIN language_codes ON lang = iso1)
SELECT id AS language, gram, freq AS estimated_freq, (sum(freq) OVER (PARTITION BY id))::BIGINT AS total,
       coalesce(found, false) AS in_profile
FROM counts LEFT JOIN known USING (id, gram) WHERE length(gram) = 3
QUALIFY freq >= total * 15e-4"""
