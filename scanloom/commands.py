"""Handlers for the `scanloom.cli` subcommands."""

from argparse import Namespace
from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scanloom.backends import Parser
from scanloom.operators.attributes import is_reported
from scanloom.operators.calls import apply_script
from scanloom.operators.detection import LanguageDetector
from scanloom.operators.files import FileFilter
from scanloom.operators.language import LanguageResources
from scanloom.operators.options import OcrOptions
from scanloom.operators.pages import rasterize_pages, split_frames, split_pages
from scanloom.operators.records import file_records, route_counts, with_call_tracking
from scanloom.plans.attribute_log import log_attributes
from scanloom.plans.catalog_store import CatalogStore
from scanloom.plans.document_archive import archive_documents
from scanloom.plans.ocr_runs import OcrJob
from scanloom.plans.page_text import PageTextFlow, flow_counts, page_table
from scanloom.plans.profile_training import train_and_publish, update_and_publish
from scanloom.plans.retention import list_removable_files
from scanloom.queries.registry import named_queries
from scanloom.sinks.files import export_page_files, export_text_files
from scanloom.sinks.route_log import log_routes
from scanloom.sinks.routes import write_routes
from scanloom.sinks.table import Table
from scanloom.sources.folders import read_text_files, scan_files
from scanloom.sources.languages import standard_codes, standard_packs
from scanloom.sources.profiles import load_profiles
from scanloom.sources.records import read_stored_records
from scanloom.sources.streams import WatchedFolder, land_new_files, stream_table
from scanloom.sources.tables import (
    DELIVERIES_SCHEMA,
    SCHEMAS,
    read_table,
    repartition_if_needed,
)
from scanloom.streaming import intake, monitoring, settling

# Maps each live view to its source table, its streaming job and the names of the job's extra arguments.
LIVE_VIEWS = {
    "route-counts": ("route_events", monitoring.stream_route_counts, ()),
    "queue-waits": ("route_events", monitoring.stream_queue_waits, ("max_disorder",)),
    "completion": ("page_texts", monitoring.stream_document_completion, ()),
}


def _build_file_filter(args: Namespace) -> FileFilter:
    return FileFilter(
        name_pattern=args.name_pattern,
        folder_pattern=args.folder_pattern if args.recursive else "",
        min_size=args.min_size,
        max_size=args.max_size,
        min_age=args.min_age,
        max_age=args.max_age,
    )


def _scan_input_files(spark: SparkSession, args: Namespace) -> DataFrame:
    return scan_files(
        spark, args.input, args.recursive, _build_file_filter(args).keeps()
    )


def _read_input_records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read an upstream step's records if the input is its output; otherwise scan the folder for matching files."""
    stored_records = read_stored_records(spark, args.input)
    if stored_records is not None and _build_file_filter(args) != FileFilter():
        raise ValueError(
            "The records of an earlier step are already chosen; give the rules to the first step"
        )
    return with_call_tracking(
        file_records(_scan_input_files(spark, args))
        if stored_records is None
        else stored_records
    )


def _read_input_table(
    spark: SparkSession, args: Namespace, schema_name: str
) -> DataFrame:
    return spark.read.schema(SCHEMAS[schema_name]).parquet(args.input)


def _get_pdf_parser(args: Namespace) -> Parser | None:
    return args.backends.parser if args.parse_packed else None


def _build_ocr_options(args: Namespace) -> OcrOptions:
    return OcrOptions(**{name: getattr(args, name) for name in vars(OcrOptions())})


def _resolve_languages(spark: SparkSession, args: Namespace) -> LanguageResources:
    codes = (
        read_table(spark, args.site, "language_codes")
        if args.site
        else standard_codes(spark)
    )
    packs = (
        read_table(spark, args.site, "language_packs")
        if args.site
        else standard_packs(spark)
    )
    resources = LanguageResources(
        codes,
        packs,
        (
            LanguageDetector(load_profiles(spark, args.profiles), codes)
            if args.profiles
            else None
        ),
    )
    _build_ocr_options(args).check(resources)
    return resources


def _build_page_text_flow(spark: SparkSession, args: Namespace) -> PageTextFlow:
    return PageTextFlow(
        args.backends, _resolve_languages(spark, args), _build_ocr_options(args)
    )


def _build_ocr_job(spark: SparkSession, args: Namespace) -> OcrJob:
    return OcrJob(
        args.backends.recognizer,
        _resolve_languages(spark, args),
        _build_ocr_options(args),
    )


def _show_counts(counts: DataFrame) -> None:
    counts.orderBy(*counts.columns).show(100, truncate=False)


def _write_routing_log(table: Table, args: Namespace) -> None:
    if args.log:
        log_routes(table.read(), args.log)


def _write_output(records: DataFrame, args: Namespace) -> None:
    write_result = write_routes(records, args.output, args.drop_route)
    _write_routing_log(write_result.table, args)
    _show_counts(write_result.report())


def attributes(spark: SparkSession, args: Namespace) -> None:
    attribute_filter = is_reported(
        args.include, args.include_pattern, args.ignore, args.ignore_pattern
    )
    log_attributes(
        _scan_input_files(spark, args),
        args.output,
        _get_pdf_parser(args),
        attribute_filter,
    )
    _show_counts(route_counts(Table(spark, f"{args.output}/files").read()))


def catalog(spark: SparkSession, args: Namespace) -> None:
    _show_counts(
        route_counts(
            CatalogStore(spark, args.output, _get_pdf_parser(args))
            .create(_scan_input_files(spark, args))
            .read()
        )
    )


def merge_catalog(spark: SparkSession, args: Namespace) -> None:
    store = CatalogStore(spark, args.output, _get_pdf_parser(args)).merge(
        _read_input_table(spark, args, "inbox_arrivals")
    )
    _show_counts(store.read().groupBy("action", "route").count())


def split(spark: SparkSession, args: Namespace) -> None:
    _write_output(
        split_pages(
            _read_input_records(spark, args),
            args.backends.splitter,
            screen=args.backends.screen_pdfs,
        ),
        args,
    )


def rasterize(spark: SparkSession, args: Namespace) -> None:
    _write_output(
        rasterize_pages(
            _read_input_records(spark, args),
            args.backends.renderer,
            screen=args.backends.screen_pdfs,
        ),
        args,
    )


def script(spark: SparkSession, args: Namespace) -> None:
    _write_output(
        apply_script(_read_input_records(spark, args), args.function, args.returns),
        args,
    )


def page_text(spark: SparkSession, args: Namespace) -> None:
    _write_routing_log(
        _build_page_text_flow(spark, args).run(
            _scan_input_files(spark, args), args.output
        ),
        args,
    )
    _show_counts(Table(spark, f"{args.output}/counts").read())


def archive(spark: SparkSession, args: Namespace) -> None:
    flow = _build_page_text_flow(spark, args)
    documents = archive_documents(_scan_input_files(spark, args), args.output, flow)
    _write_routing_log(page_table(spark, args.output), args)
    _show_counts(documents.read().groupBy("status").count())


def refresh_page_text(spark: SparkSession, args: Namespace) -> None:
    _show_counts(
        flow_counts(
            _build_page_text_flow(spark, args)
            .refresh(_read_input_table(spark, args, "inbox_arrivals"), args.output)
            .read()
        )
    )


def ocr(spark: SparkSession, args: Namespace) -> None:
    job = _build_ocr_job(spark, args)
    if args.from_folder:
        images = file_records(scan_files(spark, args.input))
    elif (images := read_stored_records(spark, args.input)) is None:
        images = repartition_if_needed(_read_input_table(spark, args, "page_images"))
    images = with_call_tracking(images)
    if args.every_frame:
        images = split_frames(images, keep_original=False).repartition("file_id")
    run_job = {
        "once": job.run,
        "resume": job.resume,
        "twice": job.run_twice,
        "retry": job.attempt,
    }[args.how]
    table = run_job(images, args.output)
    if args.how == "retry":
        _write_routing_log(table, args)
        job.retry(spark, args.output)
    _write_routing_log(table, args)
    _show_counts(route_counts(table.read()))


def export_texts(spark: SparkSession, args: Namespace) -> None:
    if (records := read_stored_records(spark, args.input)) is None:
        file_count = export_text_files(
            _read_input_table(spark, args, "page_texts"), args.output
        )
    else:
        file_count = export_page_files(records, args.output)
    print(f"{file_count} files")


def train_profiles(spark: SparkSession, args: Namespace) -> None:
    corpus = repartition_if_needed(
        spark.read.schema("lang string, text string").parquet(args.input)
    )
    if args.extend:
        profiles = update_and_publish(
            read_text_files(spark, args.extend), corpus, args.output, args.min_share
        )
    else:
        profiles = train_and_publish(corpus, args.output, args.min_share)
    _show_counts(profiles.groupBy("lang").count())


def land(spark: SparkSession, args: Namespace) -> None:
    land_new_files(
        spark, args.input, args.output, args.files_per_part, _build_file_filter(args)
    )


def _build_streaming_job(
    spark: SparkSession, args: Namespace
) -> Callable[..., StreamingQuery]:
    match args.job:
        case "intake" if args.landed and args.min_age is not None:
            return partial(settling.stream_settled_files, min_age=args.min_age)
        case "intake":
            return intake.stream_file_intake
        case "page-text":
            return partial(
                intake.stream_page_text, flow=_build_page_text_flow(spark, args)
            )
        case "ocr":
            return partial(intake.stream_scans, ocr=_build_ocr_job(spark, args))
        case "catalog":
            return partial(intake.stream_catalog, parser=_get_pdf_parser(args))
        case "attributes":
            return partial(intake.stream_attribute_log, parser=_get_pdf_parser(args))
    if args.function is None:
        raise ValueError("`watch script` needs a --function")
    return partial(intake.stream_script, script=args.function, schema=args.returns)


def watch(spark: SparkSession, args: Namespace) -> None:
    start_query = partial(
        _build_streaming_job(spark, args),
        output=args.output,
        keep_running=args.keep_running is not False,
    )
    if not args.landed:
        poll_interval = {False: None, True: timedelta(0)}.get(
            args.keep_running, args.keep_running
        )
        limits = args.max_files, args.max_bytes
        WatchedFolder(
            spark, args.input, f"{args.output}/polls", _build_file_filter(args), *limits
        ).run(start_query, poll_interval)
    elif _build_file_filter(args) == FileFilter(
        min_age=args.min_age if args.job == "intake" else None
    ):
        deliveries = stream_table(
            spark, args.input, DELIVERIES_SCHEMA, args.max_files, args.max_bytes
        )
        start_query(deliveries, keep_running=args.keep_running).awaitTermination()
    else:
        raise ValueError("Landed files are already chosen; give the rules to `land`")


def monitor(spark: SparkSession, args: Namespace) -> None:
    table_name, start_query, option_names = LIVE_VIEWS[args.view]
    options = {
        name: getattr(args, name)
        for name in option_names
        if getattr(args, name) is not None
    }
    stream_df = stream_table(
        spark, args.input, SCHEMAS[table_name], args.max_files, args.max_bytes
    )
    start_query(stream_df, args.output, args.keep_running, **options).awaitTermination()


def removable_files(spark: SparkSession, args: Namespace) -> None:
    removable_df = list_removable_files(spark, args.input, args.output).read()
    _show_counts(removable_df.selectExpr("count(*) AS files", "sum(length) AS bytes"))


def query(spark: SparkSession, args: Namespace) -> None:
    Table(spark, args.output).replace(
        named_queries()[args.name](spark, args.input)
    ).read().show()
