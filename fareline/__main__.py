import sys

from fareline.cli import main

sys.exit(main())
