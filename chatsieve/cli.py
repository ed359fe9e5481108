"""Command-line interface with one subcommand per job, exposing its inputs and keyword arguments as options."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from chatsieve.jobs import Job, discover_jobs, get_job_inputs
from chatsieve.session import session_builder, settings
from chatsieve.sources.inputs import Source, table_path
from chatsieve.sources.outputs import write_table
from chatsieve.sources.workspace import resolve_new_output_folder

_ARG_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}

# Help text for options that mean the same in every job. Job-specific options are documented by the job itself.
_SHARED_OPTION_HELP = {
    "cap": "a word that occurs this often in the messages is not indexed",
    "days_at_once": "how many days are worked on side by side",
    "dimension": "the length of a word vector",
    "every_seconds": "keep running and look for new files this often; 0 stops after those that are there",
    "files_per_batch": "the most input files in one micro-batch",
    "min_lexicon_words": "how many distinct lexicon words make a text suspicious",
    "seed": "for the random choices",
    "threshold": "the similarity from which a best match counts",
    "training_width": "how many tasks train word vectors at a time, unless the corpus needs more",
}


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _get_keyword_only_params(function: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_arguments(parser: argparse.ArgumentParser, function: Job) -> None:
    inputs = parser.add_argument_group(
        "inputs", "Parquet or tab-separated UTF-8 text. Join several paths by commas."
    )
    inputs.add_argument(
        "--tables",
        metavar="FOLDER",
        help="holds NAME.parquet for every input that is not given",
    )
    for name in get_job_inputs(function):
        inputs.add_argument(_to_cli_flag(name), metavar="PATH")
    parser.add_argument(
        "--output", metavar="FOLDER", required=True, help="where the result is stored"
    )
    parser.add_argument(
        "--partitions",
        metavar="N",
        type=int,
        help="shuffle width; default: that of the session",
    )
    for param in _get_keyword_only_params(function):
        if param.annotation is bool:
            parser.add_argument(_to_cli_flag(param.name), action="store_true")
        else:
            arg_type = _ARG_PARSERS[param.annotation]
            help_text = _SHARED_OPTION_HELP.get(param.name, "")
            help_text = (
                f"{help_text} (default: %(default)s)"
                if param.default != ""
                else help_text
            )
            parser.add_argument(
                _to_cli_flag(param.name),
                type=arg_type,
                default=param.default,
                help=help_text,
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "chatsieve", description="Screen chat messages against labelled example texts."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, function in discover_jobs().items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            allow_abbrev=False,
        )
        subparser.set_defaults(function=function, command=subparser)
        _add_arguments(subparser, function)
    return parser


def run_job(
    spark: SparkSession, function: Job, source: Source, output: str, **options
) -> None:
    """Run a job and write its result to `output` as Parquet, unless the job writes its own output."""
    if "output" in inspect.signature(function).parameters:
        function(spark, source, output, **options)
    else:
        output_folder = resolve_new_output_folder(spark, output)
        write_table(function(spark, source, **options), output_folder)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Exit with status 2 on a usage error, or 1 if an input is missing or the output already exists."""
    args = _build_parser().parse_args(argv)
    function, subparser, values = args.function, args.command, vars(args)
    if not args.tables and (
        missing := [
            _to_cli_flag(name) for name in get_job_inputs(function) if not values[name]
        ]
    ):
        subparser.error(f"give --tables, or else {' and '.join(missing)}")
    if not args.output:
        subparser.error("--output must name a folder")
    if args.partitions is not None and args.partitions < 1:
        subparser.error("--partitions must be at least 1")
    source = {
        name: values[name] or table_path(args.tables, name)
        for name in get_job_inputs(function)
    }
    options = {
        param.name: values[param.name] for param in _get_keyword_only_params(function)
    }
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(args.partitions)}
        if args.partitions
        else {}
    )

    spark = (
        SparkSession.getActiveSession()
        or session_builder(function.__name__).getOrCreate()
    )
    try:
        with settings(spark, shuffle_conf):
            run_job(spark, function, source, args.output, **options)
    except (FileExistsError, FileNotFoundError) as error:
        subparser.exit(1, f"{error}\n")
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith(
            ("PATH_NOT_FOUND", "UNRESOLVED_COLUMN")
        ):
            raise
        subparser.exit(
            1,
            f"an input is missing or lacks a column: {error.getMessage().splitlines()[0]}\n",
        )
