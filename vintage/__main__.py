from vintage.cli import main

main()
