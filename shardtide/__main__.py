"""Entry point for `python -m shardtide` and for `spark-submit`."""

from shardtide.cli import main

if __name__ == "__main__":
    main()
