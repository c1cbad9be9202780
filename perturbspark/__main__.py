"""Entry point for `python -m perturbspark` and `spark-submit`."""

import sys

from perturbspark.cli import main

if __name__ == "__main__":
    sys.exit(main())
