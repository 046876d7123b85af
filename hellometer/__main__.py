from hellometer.cli import main

raise SystemExit(main())
