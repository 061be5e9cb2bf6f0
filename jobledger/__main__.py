import sys

from jobledger.cli import main

sys.exit(main())
