"""Run a corpus job: ``python -m shelfspark.llm JOB DATA OUT``."""

import argparse
import inspect

from shelfspark.llm import queries
from shelfspark.session import build_session

parser = argparse.ArgumentParser(
    prog="shelfspark.llm", description="Prepare a training corpus."
)
jobs = parser.add_subparsers(metavar="JOB", required=True)
for name, job in inspect.getmembers(queries, inspect.isfunction):
    parameters = list(inspect.signature(job).parameters)
    if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
        command = jobs.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument("out_dir", help="a new folder for the result, as Parquet")
        for option in parameters[2:]:
            command.add_argument(f"--{option.replace('_', '-')}")

arguments = vars(parser.parse_args())
job = arguments.pop("job")
out_dir = arguments.pop("out_dir")
job(build_session(), **arguments).write.parquet(out_dir)
