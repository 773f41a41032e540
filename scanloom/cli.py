"""Command-line interface. Run with `python -m scanloom COMMAND` or through `spark-submit`."""

import logging
import pkgutil
from argparse import ArgumentParser, BooleanOptionalAction
from collections.abc import Callable, Sequence
from datetime import timedelta
from fractions import Fraction

from scanloom import commands
from scanloom.backends import Backends, stand_ins, tools
from scanloom.operators.language import MODES
from scanloom.operators.options import ENGINE_MODES, PAGE_SEG_MODES, OcrOptions
from scanloom.operators.profiles import MIN_SHARE
from scanloom.queries.registry import named_queries
from scanloom.session import STREAM_SETTINGS, build_session
from scanloom.sources.streams import FILES_PER_POLL

NAMED_BACKENDS = {"tools": tools.TOOLS, "stand-ins": stand_ins.STAND_INS}
STREAMING_COMMANDS = ("watch", "monitor")
CHAINED_INPUT_HELP = "folder tree, or the output of an earlier step"


def backends(name: str) -> Backends:
    return NAMED_BACKENDS.get(name) or pkgutil.resolve_name(name)


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _add_file_options(command: ArgumentParser) -> None:
    filter_group = command.add_argument_group(
        "files to take", "Patterns must match whole, and bounds are inclusive."
    )
    filter_group.add_argument(
        "--recursive",
        action=BooleanOptionalAction,
        default=True,
        help="look into subfolders",
    )
    filter_group.add_argument("--name-pattern", metavar="REGEX")
    filter_group.add_argument(
        "--folder-pattern",
        metavar="REGEX",
        help="for the path below the input, without the name",
    )
    for bound in ("min", "max"):
        filter_group.add_argument(f"--{bound}-size", type=int, metavar="BYTES")
        filter_group.add_argument(f"--{bound}-age", type=seconds, metavar="SECONDS")


def _add_backend_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--backends",
        type=backends,
        default="tools",
        help="tools, stand-ins or module:object",
    )
    command.add_argument(
        "--tool-timeout",
        type=float,
        metavar="SECONDS",
        help="fail a record whose tool takes longer",
    )


def _add_log_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--log",
        metavar="FOLDER",
        help="append the calls behind the stored records to a routing log",
    )


def _add_script_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--returns",
        default="attributes map<string,string>",
        help="schema of the function's dict",
    )


def _add_catalog_options(command: ArgumentParser) -> None:
    _add_backend_options(command)
    command.add_argument(
        "--parse-packed",
        action="store_true",
        help="send PDFs with object streams to the parser",
    )


def _add_route_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--drop-route",
        action="append",
        default=[],
        metavar="ROUTE",
        help="count it, write nothing",
    )


def _add_ocr_options(command: ArgumentParser) -> None:
    ocr_group = command.add_argument_group("recognition")
    ocr_group.add_argument(
        "--language-mode", choices=MODES, help="how the file name gives the language"
    )
    ocr_group.add_argument(
        "--pattern", help="regular expression whose group 1 is the name's language tag"
    )
    ocr_group.add_argument(
        "--ignore-case", action="store_true", help="accept upper-case tags"
    )
    ocr_group.add_argument("--default-language")
    ocr_group.add_argument(
        "--data-dir", help="the OCR engine's data folder on the executors"
    )
    ocr_group.add_argument("--page-seg-mode", type=int, choices=PAGE_SEG_MODES)
    ocr_group.add_argument("--engine-mode", type=int, choices=ENGINE_MODES)
    ocr_group.add_argument(
        "--profiles", help="folder of language profiles, needed for detection"
    )
    ocr_group.add_argument(
        "--site",
        help="folder with the site's own language_codes and language_packs tables",
    )
    command.set_defaults(**vars(OcrOptions()))


def _add_poll_options(command: ArgumentParser) -> None:
    trigger_group = command.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--keep-running",
        action="store_true",
        help="wait for more files instead of ending",
    )
    trigger_group.add_argument(
        "--every",
        type=seconds,
        dest="keep_running",
        metavar="SECONDS",
        help="keep polling so often",
    )
    limit_group = command.add_mutually_exclusive_group()
    limit_group.add_argument(
        "--max-files", type=int, default=FILES_PER_POLL, help="files per poll"
    )
    limit_group.add_argument("--max-bytes", type=int, help="bytes per poll")


def _add_subcommand(
    subparsers,
    name: str,
    handler: Callable,
    summary: str,
    *option_adders: Callable[[ArgumentParser], None],
    reads: str = "folder tree",
    first: dict | None = None,
) -> ArgumentParser:
    """Add a subcommand whose positional arguments are `first` (if given), the input and the output."""
    command = subparsers.add_parser(name, help=summary, description=summary)
    if first:
        command.add_argument(**first)
    command.add_argument("input", help=reads)
    command.add_argument("output", help="folder to write to")
    command.set_defaults(run=handler)
    for add_options in option_adders:
        add_options(command)
    return command


def _add_metadata_commands(to) -> None:
    options = (_add_file_options, _add_catalog_options)
    log_parser = _add_subcommand(
        to,
        "log-attributes",
        commands.attributes,
        "Log the metadata of a folder's PDFs",
        *options,
    )
    log_parser.add_argument(
        "--include",
        action="append",
        metavar="KEY",
        help="log only this attribute; may be repeated",
    )
    log_parser.add_argument("--include-pattern", metavar="REGEX")
    log_parser.add_argument(
        "--ignore",
        action="append",
        default=[],
        metavar="KEY",
        help="never log this attribute",
    )
    log_parser.add_argument("--ignore-pattern", metavar="REGEX")

    _add_subcommand(
        to,
        "catalog",
        commands.catalog,
        "Start a stored catalog of a folder's PDFs",
        *options,
    )
    summary = "Merge newer deliveries into a stored catalog"
    _add_subcommand(
        to,
        "merge-catalog",
        commands.merge_catalog,
        summary,
        _add_catalog_options,
        reads="landing folder",
    )

    function_arg = {
        "dest": "function",
        "type": pkgutil.resolve_name,
        "help": "module:function of (content, attributes)",
    }
    summary = "Run your function on every file"
    options = (
        _add_file_options,
        _add_route_options,
        _add_script_options,
        _add_log_options,
    )
    _add_subcommand(
        to,
        "script",
        commands.script,
        summary,
        *options,
        reads=CHAINED_INPUT_HELP,
        first=function_arg,
    )


def _add_page_commands(to) -> None:
    options = (_add_file_options, _add_backend_options, _add_log_options)
    _add_subcommand(
        to,
        "split",
        commands.split,
        "Split PDFs into pages",
        *options,
        _add_route_options,
        reads=CHAINED_INPUT_HELP,
    )
    _add_subcommand(
        to,
        "rasterize",
        commands.rasterize,
        "Render PDFs as TIFFs",
        *options,
        _add_route_options,
        reads=CHAINED_INPUT_HELP,
    )
    _add_subcommand(
        to,
        "page-text",
        commands.page_text,
        "Turn a folder's PDFs into page texts",
        *options,
        _add_ocr_options,
    )
    _add_subcommand(
        to,
        "archive",
        commands.archive,
        "Turn a folder's PDFs into whole documents",
        *options,
        _add_ocr_options,
    )

    options = (_add_backend_options, _add_ocr_options)
    summary = "Replace the page texts of the documents that were delivered anew"
    _add_subcommand(
        to,
        "refresh-page-text",
        commands.refresh_page_text,
        summary,
        *options,
        reads="landing folder",
    )
    images_help = "Parquet table of image records, or the output of an earlier step"
    ocr_parser = _add_subcommand(
        to,
        "ocr",
        commands.ocr,
        "Recognize images",
        *options,
        _add_log_options,
        reads=images_help,
    )
    ocr_parser.add_argument(
        "--how", choices=("once", "resume", "twice", "retry"), default="once"
    )
    ocr_parser.add_argument(
        "--from-folder",
        action="store_true",
        help="the input is a folder tree of image files",
    )
    ocr_parser.add_argument(
        "--every-frame",
        action="store_true",
        help="the images are TIFFs; read all their frames",
    )


def _add_table_commands(to) -> None:
    texts_help = "Parquet table of page texts, or the output of ocr or page-text"
    _add_subcommand(
        to,
        "export-texts",
        commands.export_texts,
        "Write each text as a file",
        reads=texts_help,
    )
    corpus_help = "Parquet table with lang and text"
    train_parser = _add_subcommand(
        to,
        "train-profiles",
        commands.train_profiles,
        "Train language profiles",
        reads=corpus_help,
    )
    train_parser.add_argument(
        "--min-share",
        type=Fraction,
        default=MIN_SHARE,
        help="keep grams above this share of letters",
    )
    train_parser.add_argument(
        "--extend", metavar="FOLDER", help="add the corpus to a copy of these profiles"
    )
    name_arg = {
        "dest": "name",
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    }
    _add_subcommand(
        to,
        "query",
        commands.query,
        "Run a ready-made query and store its result",
        reads="data folder",
        first=name_arg,
    )


def _add_polling_commands(to) -> None:
    land_parser = _add_subcommand(
        to,
        "land",
        commands.land,
        "Append a folder's new and changed files to a landing folder",
        _add_file_options,
    )
    land_parser.add_argument(
        "--files-per-part", type=int, help="deliveries per landed Parquet file"
    )

    job_arg = {
        "dest": "job",
        "choices": ("intake", "attributes", "catalog", "page-text", "ocr", "script"),
    }
    options = (
        _add_poll_options,
        _add_file_options,
        _add_catalog_options,
        _add_ocr_options,
        _add_script_options,
    )
    watch_parser = _add_subcommand(
        to,
        "watch",
        commands.watch,
        "Process files as they are delivered",
        *options,
        first=job_arg,
    )
    watch_parser.add_argument(
        "--landed",
        action="store_true",
        help="the input is a landing folder that `land` fills",
    )
    watch_parser.add_argument(
        "--function",
        type=pkgutil.resolve_name,
        help="module:function that `script` runs",
    )

    view_arg = {"dest": "view", "choices": commands.LIVE_VIEWS}
    summary = "Keep a live view of the routing log or the text archive"
    monitor_parser = _add_subcommand(
        to,
        "monitor",
        commands.monitor,
        summary,
        _add_poll_options,
        reads="Parquet folder",
        first=view_arg,
    )
    monitor_parser.add_argument(
        "--max-disorder",
        type=seconds,
        metavar="SECONDS",
        help="how far the log may be out of order",
    )

    _add_subcommand(
        to,
        "removable-files",
        commands.removable_files,
        "List the files that the job at OUTPUT has safely taken",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="scanloom", description="Document intake and OCR on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for add_commands in (
        _add_metadata_commands,
        _add_page_commands,
        _add_table_commands,
        _add_polling_commands,
    ):
        add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if getattr(args, "tool_timeout", None) is not None:
        if args.backends is not tools.TOOLS:
            raise ValueError("--tool-timeout applies only to --backends tools")
        args.backends = tools.build_tool_backends(args.tool_timeout)
    logging.basicConfig(level=logging.WARNING)
    args.run(
        build_session(
            settings=STREAM_SETTINGS if args.command in STREAMING_COMMANDS else None
        ),
        args,
    )
