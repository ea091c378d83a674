"""``python -m millrace``: run a job from the command line."""

import sys

from millrace.cli import main

if __name__ == "__main__":
    sys.exit(main())
