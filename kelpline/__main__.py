"""Entry point of ``python -m kelpline``."""

import sys

from kelpline.cli import main

sys.exit(main())
