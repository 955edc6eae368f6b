import sys

from towerline.cli import main

sys.exit(main())
