"""Entry point for ``python -m farehouse`` and ``spark-submit``."""

import sys

from farehouse.cli import main

sys.exit(main())
