import sys

from reelmood.cli import main

sys.exit(main())
