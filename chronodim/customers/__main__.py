"""Load one customer snapshot into all four dimension types, and print what was written."""

import argparse
from collections.abc import Sequence
from datetime import datetime

from chronodim.customers.model import TABLE_SCHEMAS, CUSTOMER_CONSTRAINTS, WAREHOUSE
from chronodim.errors import ChronodimError
from chronodim.plans.daily import Warehouse
from chronodim.plans.gated import validate_and_load
from chronodim.session import build_session
from chronodim.sources.declared import Source


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m chronodim.customers", description=__doc__
    )
    parser.add_argument(
        "--source", required=True, help="path or table of a complete snapshot"
    )
    parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc", "csv", "json", "table"],
    )
    parser.add_argument(
        "--target", required=True, help="where the tables are, or will be, kept"
    )
    parser.add_argument(
        "--run-id", required=True, help="repeat it to retry a failed run"
    )
    parser.add_argument(
        "--load-time",
        required=True,
        type=datetime.fromisoformat,
        help="as in 2024-04-07T12:00",
    )
    parser.add_argument(
        "--failing-rows",
        default="load",
        choices=["load", "quarantine", "refuse"],
        help="what to do about rows with a missing or overlong value",
    )
    args = parser.parse_args(argv)

    spark = build_session()
    source = Source(args.source, TABLE_SCHEMAS["src_customers"], args.format)
    warehouse = Warehouse(spark, args.target, WAREHOUSE)
    try:
        if args.failing_rows == "load":
            warehouse.load(source.read_checked(spark), args.run_id, args.load_time)
        else:
            strict = args.failing_rows == "refuse"
            validate_and_load(
                source,
                warehouse,
                args.run_id,
                args.load_time,
                CUSTOMER_CONSTRAINTS,
                strict,
            )
    except ChronodimError as error:
        parser.exit(1, f"load refused: {error}\n")
    warehouse.report(args.run_id).orderBy("table_name").show()


if __name__ == "__main__":
    main()
