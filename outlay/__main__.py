from outlay.cli import main

raise SystemExit(main())
