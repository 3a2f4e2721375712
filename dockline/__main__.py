"""Entry point for ``python -m dockline`` and for ``spark-submit``."""

import sys

from dockline.cli import main

sys.exit(main())
