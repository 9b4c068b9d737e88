"""Entry point for `python -m clinlake` and `spark-submit`."""

import sys

from clinlake.cli import main

sys.exit(main())
