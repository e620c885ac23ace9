import sys

from propense.cli import main

sys.exit(main())
