"""Run the CLI with `python -m viewledger`, or by passing this file to `spark-submit`."""

import sys

from viewledger.cli import main

sys.exit(main())
