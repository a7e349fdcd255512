"""Entry point for ``python -m fairfunnel`` and ``spark-submit``."""

import sys

from fairfunnel.cli import main

if __name__ == "__main__":
    sys.exit(main())
