import sys

from starledger.cli import main

sys.exit(main())
