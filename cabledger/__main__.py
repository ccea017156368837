import sys

from cabledger.cli import main

sys.exit(main())
