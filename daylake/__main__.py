"""Entry point for ``python -m daylake`` and ``spark-submit``."""

import sys

from daylake.cli import main

sys.exit(main())
