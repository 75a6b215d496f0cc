import sys

from wearwise.cli import main

sys.exit(main())
