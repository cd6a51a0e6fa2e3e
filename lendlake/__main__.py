import sys

from lendlake.cli import main

sys.exit(main())
