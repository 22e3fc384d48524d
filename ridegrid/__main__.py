import sys

from ridegrid.cli import main

sys.exit(main())
