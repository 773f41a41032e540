"""Load a site's language resources from the tables in its data directory."""

from pyspark.sql import DataFrame, SparkSession

from scanloom.operators.detection import LanguageDetector
from scanloom.operators.language import LanguageResources
from scanloom.sources.profiles import parse_profiles
from scanloom.sources.tables import read_table


def load_installed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_profiles(read_table(spark, data_dir, "profile_files"))


def build_site_detector(spark: SparkSession, data_dir: str) -> LanguageDetector:
    return LanguageDetector(
        load_installed_profiles(spark, data_dir),
        read_table(spark, data_dir, "language_codes"),
    )


def load_site_languages(
    spark: SparkSession, data_dir: str, detecting: bool = False
) -> LanguageResources:
    codes = read_table(spark, data_dir, "language_codes")
    packs = read_table(spark, data_dir, "language_packs")
    return LanguageResources(
        codes, packs, build_site_detector(spark, data_dir) if detecting else None
    )
